SELECT id, community, title, selftext, score, num_comments AS comments,
       make_timestamp((created_utc * 1e6)::BIGINT) AS created_utc, url,
       coalesce(author, 'None') AS author, upvote_ratio
FROM posts
