-- uses: validate_run_requests, framed_posts, normalize_posts
SELECT request_id, id, community, post_rank::INT AS post_rank, score, comments, created_utc
FROM framed_posts JOIN normalize_posts USING (id)
JOIN (SELECT *, unnest(communities) AS community FROM validate_run_requests)
    USING (timeframe, community)
WHERE post_rank <= post_limit
