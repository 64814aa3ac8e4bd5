-- uses: raw_texts, text_tokens
WITH neighbours AS (
    SELECT text_key, place, polarity * coalesce(lag(intensity) OVER text, 1) AS polarity,
           valence AS v0, lag(modifier, 1) OVER text AS m1, lag(modifier, 2) OVER text AS m2,
           lag(modifier, 3) OVER text AS m3
    FROM text_tokens LEFT JOIN lexicon USING (token)
    LEFT JOIN (SELECT token, intensity, {kind: kind, weight: weight} AS modifier FROM modifiers)
        USING (token)
    WINDOW text AS (PARTITION BY text_key ORDER BY place)
), modified AS (
    SELECT text_key, place, polarity,
           CASE m1.kind WHEN 'booster' THEN v0 + sign(v0) * m1.weight
                        WHEN 'negator' THEN v0 * m1.weight ELSE v0 END AS v1,
           CASE m2.kind WHEN 'booster' THEN v1 + sign(v1) * m2.weight * 0.95
                        WHEN 'negator' THEN v1 * m2.weight ELSE v1 END AS v2,
           CASE m3.kind WHEN 'booster' THEN v2 + sign(v2) * m3.weight * 0.9
                        WHEN 'negator' THEN v2 * m3.weight ELSE v2 END AS v3
    FROM neighbours
), totals AS (
    SELECT text_key, count(polarity)::INT AS hits, count(polarity) + count(v3) > 0 AS is_rated,
           avg(least(1, greatest(-1, polarity))) FILTER (polarity IS NOT NULL) AS mean,
           coalesce(sum(v3 ORDER BY place), 0) AS s
    FROM (SELECT md5(raw) AS text_key FROM raw_texts) LEFT JOIN modified USING (text_key)
    GROUP BY text_key
)
SELECT text_key, hits, is_rated, coalesce(mean, 0) AS polarity,
       round(s / sqrt(s * s + 15), 4) AS compound
FROM totals
