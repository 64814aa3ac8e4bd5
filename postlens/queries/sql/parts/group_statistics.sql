-- The six statistics for each value of the struct `owner` in `ranked`, which has a `post_rank`.
SELECT unnest(owner), count(*) AS n_posts, avg(x) AS sentiment_mean,
       stddev_samp(x) AS sentiment_std,
       if(max(x) - min(x) < 1e-9, NULL, avg(d ^ 3) / avg(d ^ 2) ^ 1.5) AS sentiment_skew,
       if(max(x) - min(x) < 1e-9, NULL, avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3) AS sentiment_kurtosis,
       avg(0.5 * comments_scaled + 0.5 * score_scaled) AS engagement_score,
       avg(rolling_std) AS volatility
FROM (
    SELECT owner, combined_sentiment AS x, x - avg(x) OVER whole AS d,
           (comments - min(comments) OVER whole)
               / nullif(max(comments) OVER whole - min(comments) OVER whole, 0) AS comments_scaled,
           (score - min(score) OVER whole)
               / nullif(max(score) OVER whole - min(score) OVER whole, 0) AS score_scaled,
           if(count(*) OVER run = 5, stddev_samp(x) OVER run, NULL) AS rolling_std
    FROM ranked
    WINDOW whole AS (PARTITION BY owner),
           run AS (PARTITION BY owner ORDER BY post_rank ROWS 4 PRECEDING)
)
GROUP BY owner
