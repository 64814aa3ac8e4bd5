-- uses: listed_posts
SELECT id, community, title, selftext, score, comments, created_utc, url, author, upvote_ratio
FROM listed_posts
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY fetched_at DESC, page_id DESC, child_no DESC) = 1
