-- uses: keyed_fetches, text_tokens, token_dictionary
WITH counts AS (
    SELECT id, token, count(token)::INT AS n
    FROM keyed_fetches ANTI JOIN posts USING (id) LEFT JOIN text_tokens USING (text_key)
    WHERE is_latest GROUP BY ALL
)
SELECT id, sum(n)::INT AS n_tokens, sum(if(token_id IS NULL, n, 0))::INT AS n_unseen,
       coalesce(list({token: token, n_occurrences: n} ORDER BY token)
                    FILTER (token_id IS NOT NULL), []) AS bag
FROM counts LEFT JOIN token_dictionary USING (token)
GROUP BY id
