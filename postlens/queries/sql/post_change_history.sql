-- uses: scored_fetches
SELECT fetch_id, id, (row_number() OVER post)::INT AS seq, fetched_at, combined_sentiment,
       score - lag(score) OVER post AS score_change,
       comments - lag(comments) OVER post AS comments_change,
       combined_sentiment - lag(combined_sentiment) OVER post AS sentiment_change,
       seq > 1 AND (title IS DISTINCT FROM lag(title) OVER post
                    OR selftext IS DISTINCT FROM lag(selftext) OVER post) AS edited
FROM scored_fetches
WINDOW post AS (PARTITION BY id ORDER BY fetched_at, fetch_id)
