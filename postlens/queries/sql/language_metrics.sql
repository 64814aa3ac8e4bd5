-- uses: keyed_posts, text_tokens, text_markers
WITH words AS (
    SELECT text_key, subjectivity,
           greatest(1, len(regexp_extract_all(token, '[aeiouy]+'))) AS syllables,
           coalesce(pos, if(token LIKE '%ly', 'ADV', 'NOUN')) AS class
    FROM text_tokens LEFT JOIN lexicon USING (token) LEFT JOIN word_forms USING (token)
), texts AS (
    SELECT text_key, count(*)::DOUBLE AS n, avg(subjectivity) AS subjective,
           sum(syllables)::DOUBLE AS syllables,
           count(*) FILTER (class IN ('NOUN', 'ADJ', 'ADP', 'DET')) AS formal,
           count(*) FILTER (class IN ('INTJ', 'PRON', 'ADV')) AS informal
    FROM words GROUP BY text_key
)
SELECT id, coalesce(subjective, 0) AS subjectivity,
       coalesce(206.835 - 1.015 * n - 84.6 * syllables / n, 0) AS readability_score,
       coalesce(n, 0) AS avg_sentence_length,
       coalesce(formal / nullif(formal + informal, 0), 0.5) AS formality_score,
       {joy: joy, anger: anger, fear: fear, surprise: surprise} AS emotion_scores, stance
FROM keyed_posts JOIN text_markers USING (text_key) LEFT JOIN texts USING (text_key)
