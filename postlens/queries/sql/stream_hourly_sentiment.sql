-- uses: scored_fetches
SELECT community, date_trunc('hour', fetched_at) AS window_start, count(*) AS n_fetches,
       avg(combined_sentiment) AS sentiment_mean, min(combined_sentiment) AS sentiment_min,
       max(combined_sentiment) AS sentiment_max
FROM scored_fetches
GROUP BY ALL
