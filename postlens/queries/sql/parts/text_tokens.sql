-- uses: emoji_texts, expanded_texts
-- The cleaned tokens of every text, numbered from 1.
WITH bare AS (
    SELECT named.text_key,
           regexp_extract_all(
               regexp_replace(
                   regexp_replace(lower(expanded.text), '(http|www)[^\pZ\t-\r\x{85}]+', '', 'g'),
                   '[^\pL\p{Nl}\p{No}_\pZ\t-\r\x{85}]', '', 'g'),
               '[^\pZ\t-\r\x{85}]+') AS words
    FROM emoji_texts AS named JOIN expanded_texts AS expanded ON expanded.text_key = md5(named.text)
), words AS (
    SELECT text_key, unnest(words) AS token, generate_subscripts(words, 1) AS position FROM bare
)
SELECT text_key, row_number() OVER (PARTITION BY text_key ORDER BY position) AS place,
       coalesce(lemma, token) AS token
FROM words ANTI JOIN stop_words USING (token) LEFT JOIN word_forms USING (token)
