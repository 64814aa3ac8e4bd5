-- uses: text_tokens
-- Walks each text's longest matches from the left; `free` is the first token not yet taken.
WITH RECURSIVE names AS (
    SELECT phrase, min(entity_label) AS entity_label FROM gazetteer GROUP BY phrase
), phrases AS (
    SELECT text_key, place,
           (sum(length(token) + 1) OVER text - length(token) - 1)::INT AS start_char,
           unnest([token, token || ' ' || lead(token) OVER text,
                   token || ' ' || lead(token) OVER text || ' ' || lead(token, 2) OVER text])
               AS phrase
    FROM text_tokens
    WINDOW text AS (PARTITION BY text_key ORDER BY place)
), longest AS (
    SELECT text_key, place, start_char, max(phrase) AS phrase,
           row_number() OVER (PARTITION BY text_key ORDER BY place) AS step
    FROM phrases JOIN names USING (phrase)
    GROUP BY text_key, place, start_char
), walk AS (
    SELECT text_key, 0::BIGINT AS step, false AS taken, 1::BIGINT AS free
    FROM longest WHERE step = 1
    UNION ALL
    SELECT walk.text_key, longest.step, place >= free,
           if(place >= free, place + len(string_split(phrase, ' ')), free)
    FROM walk JOIN longest ON longest.text_key = walk.text_key AND longest.step = walk.step + 1
)
SELECT text_key, start_char, (start_char + length(phrase))::INT AS end_char, phrase AS entity,
       entity_label
FROM walk JOIN longest USING (text_key, step) JOIN names USING (phrase)
WHERE taken
