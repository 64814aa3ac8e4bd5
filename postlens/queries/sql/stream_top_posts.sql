-- uses: keyed_fetches
SELECT community,
       (row_number() OVER (PARTITION BY community ORDER BY score DESC NULLS LAST, id))::INT
           AS post_rank,
       id, title, score
FROM keyed_fetches WHERE is_latest
QUALIFY post_rank <= 100
