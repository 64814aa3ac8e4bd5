-- uses: raw_texts, text_tokens
SELECT text_key, coalesce(string_agg(token, ' ' ORDER BY place), '') AS cleaned
FROM (SELECT md5(raw) AS text_key FROM raw_texts) LEFT JOIN text_tokens USING (text_key)
GROUP BY text_key
