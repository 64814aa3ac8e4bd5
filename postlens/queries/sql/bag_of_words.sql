-- uses: keyed_posts, text_tokens, token_dictionary
SELECT id, token, token_id, count(*)::INT AS n_occurrences
FROM keyed_posts JOIN text_tokens USING (text_key) JOIN token_dictionary USING (token)
GROUP BY ALL
