-- uses: scored_posts
SELECT community, (isodow(created_utc) - 1)::INT AS day_of_week,
       hour(created_utc)::INT AS post_hour,
       count(*) AS n_posts, avg(score::DOUBLE * comments) AS engagement_mean,
       median(score::DOUBLE * comments) AS engagement_median,
       avg(combined_sentiment) AS sentiment_mean
FROM scored_posts
GROUP BY ALL
