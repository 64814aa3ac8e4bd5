-- Each fetch once, normalized, and whether it is its post's latest.
SELECT fetch_id, fetched_at, id, community, title, selftext, score, num_comments AS comments,
       make_timestamp((created_utc * 1e6)::BIGINT) AS created_utc, url,
       coalesce(author, 'None') AS author, upvote_ratio,
       md5(coalesce(title, '')) AS title_key, md5(coalesce(selftext, '')) AS text_key,
       row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_latest
FROM (SELECT DISTINCT * FROM post_fetches)
