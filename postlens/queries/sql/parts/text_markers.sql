-- uses: cleaned_texts
WITH markers (kind, words) AS (
    VALUES ('joy', ['happy', 'great', 'excellent', 'good', 'positive']),
           ('anger', ['angry', 'mad', 'furious', 'negative', 'bad']),
           ('fear', ['scared', 'afraid', 'worried', 'concerned']),
           ('surprise', ['wow', 'unexpected', 'surprised', 'shocking']),
           ('agreement', ['agree', 'yes', 'correct', 'right', 'true']),
           ('disagreement', ['disagree', 'no', 'wrong', 'false', 'incorrect'])
)
SELECT text_key,
       sum(n) FILTER (kind = 'joy')::INT AS joy,
       sum(n) FILTER (kind = 'anger')::INT AS anger,
       sum(n) FILTER (kind = 'fear')::INT AS fear,
       sum(n) FILTER (kind = 'surprise')::INT AS surprise,
       sum(n) FILTER (kind = 'agreement')::INT AS n_agreement,
       sum(n) FILTER (kind = 'disagreement')::INT AS n_disagreement,
       CASE sign(n_agreement - n_disagreement)
           WHEN 1 THEN 'agreement' WHEN -1 THEN 'disagreement' ELSE 'neutral' END AS stance
FROM (SELECT text_key, kind, len(string_split(cleaned, word)) - 1 AS n
      FROM cleaned_texts, (SELECT kind, unnest(words) AS word FROM markers))
GROUP BY text_key
