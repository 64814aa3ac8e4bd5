-- uses: keyed_posts, text_tokens
WITH impacts AS (
    SELECT community, token, if(polarity > 0, 'positive', 'negative') AS direction,
           count(*) AS n_occurrences, count(*) * polarity AS impact
    FROM (SELECT community, unnest([title_key, text_key]) AS text_key FROM keyed_posts)
    JOIN text_tokens USING (text_key) JOIN lexicon USING (token)
    WHERE polarity <> 0
    GROUP BY community, token, polarity
)
SELECT community, direction,
       (row_number() OVER (PARTITION BY community, direction ORDER BY abs(impact) DESC, token))::INT
           AS word_rank,
       token, n_occurrences, impact
FROM impacts
QUALIFY word_rank <= 10
