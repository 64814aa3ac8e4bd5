-- uses: current_posts
SELECT community, created_utc::DATE AS post_day, count(*) AS n_posts,
       avg(combined_sentiment) AS sentiment_mean, coalesce(sum(score), 0)::BIGINT AS total_score,
       coalesce(sum(comments), 0)::BIGINT AS total_comments, count(fetch_id) AS n_refreshed
FROM current_posts
GROUP BY ALL
