WITH chunks AS (
    SELECT id, unnest(parts) AS chunk, generate_subscripts(parts, 1) AS place
    FROM (SELECT id, regexp_extract_all(selftext, '[^\pZ\t-\r\x{85}]+') AS parts FROM posts)
), numbered AS (
    SELECT id, chunk,
           count(*) FILTER (right(chunk, 1) IN ('.', '!', '?')) OVER (
               PARTITION BY id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS sentence
    FROM chunks
), counts AS (
    SELECT id, count(DISTINCT sentence) AS sentences, count(*) AS words,
           sum(greatest(1, len(regexp_extract_all(chunk, '[aeiouyAEIOUY]+'))))::DOUBLE AS syllables
    FROM numbered WHERE regexp_matches(chunk, '\pL') GROUP BY id
)
SELECT id, coalesce(sentences, 0)::INT AS n_sentences, coalesce(words, 0)::INT AS n_words,
       coalesce(words / sentences, 0) AS avg_sentence_length,
       coalesce(206.835 - 1.015 * (words / sentences) - 84.6 * syllables / words, 0)
           AS readability_score
FROM posts LEFT JOIN counts USING (id)
