-- Every post's rank in each time frame that holds it.
SELECT timeframe, id,
       row_number() OVER (PARTITION BY timeframe, community ORDER BY score DESC NULLS LAST, id)
           AS post_rank,
       count(*) OVER (PARTITION BY timeframe, community) AS n_in_frame
FROM posts,
     (VALUES ('hour', 1), ('day', 24), ('week', 168), ('month', 720), ('year', 8760), ('all', NULL))
         AS frames (timeframe, n_hours)
WHERE n_hours IS NULL OR created_utc > (SELECT max(created_utc) FROM posts) - n_hours * 3600
