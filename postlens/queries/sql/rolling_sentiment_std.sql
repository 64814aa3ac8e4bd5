-- uses: scored_posts
SELECT id, community, row_number() OVER run AS post_rank, combined_sentiment,
       if(post_rank >= 5, stddev_samp(combined_sentiment) OVER run, NULL) AS rolling_std
FROM scored_posts
WINDOW run AS (PARTITION BY community ORDER BY score DESC NULLS LAST, id ROWS 4 PRECEDING)
