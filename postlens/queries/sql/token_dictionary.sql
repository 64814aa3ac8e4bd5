-- uses: keyed_posts, text_tokens
SELECT token, row_number() OVER (ORDER BY token) - 1 AS token_id,
       count(DISTINCT id) AS n_documents, count(*) AS n_occurrences
FROM keyed_posts JOIN text_tokens USING (text_key)
GROUP BY token
