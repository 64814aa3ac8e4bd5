-- uses: normalize_posts, stream_latest_posts
SELECT * EXCLUDE (first_fetched_at),
       if(id IN (SELECT id FROM posts), 'updated', 'inserted') AS merge_action
FROM stream_latest_posts
UNION ALL
SELECT *, NULL, 'kept' FROM normalize_posts ANTI JOIN post_fetches USING (id)
