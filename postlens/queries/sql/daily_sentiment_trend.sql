-- uses: scored_posts
WITH days AS (
    SELECT community, created_utc::DATE AS post_day, count(*) AS n_posts,
           avg(combined_sentiment) AS sentiment_mean
    FROM scored_posts GROUP BY ALL
)
SELECT days.*, count(id) AS baseline_posts, avg(combined_sentiment) AS baseline_mean,
       sentiment_mean - baseline_mean AS sentiment_shift
FROM days LEFT JOIN scored_posts AS earlier
    ON earlier.community = days.community
    AND created_utc::DATE BETWEEN post_day - 7 AND post_day - 1
GROUP BY days.community, post_day, n_posts, sentiment_mean
