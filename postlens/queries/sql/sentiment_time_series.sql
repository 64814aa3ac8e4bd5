-- uses: scored_posts
SELECT id, community, row_number() OVER (PARTITION BY community ORDER BY created_utc, id) AS seq,
       created_utc, combined_sentiment
FROM scored_posts
