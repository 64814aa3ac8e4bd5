-- uses: keyed_fetches
SELECT id, community, title, selftext, score, comments, created_utc, url, author, upvote_ratio,
       min(fetched_at) OVER (PARTITION BY id) AS first_fetched_at, fetched_at AS last_fetched_at
FROM keyed_fetches
QUALIFY is_latest
