-- uses: raw_texts
WITH listed AS (
    SELECT string_agg(regexp_escape(emoji), '|' ORDER BY length(emoji) DESC) AS pattern
    FROM emoji_names
), pieces AS (
    SELECT text_key, unnest(gaps) AS gap, unnest(found) AS emoji,
           generate_subscripts(gaps, 1) AS place
    FROM (SELECT md5(raw) AS text_key, regexp_split_to_array(raw, pattern) AS gaps,
                 regexp_extract_all(raw, pattern) AS found
          FROM raw_texts, listed)
)
SELECT text_key, count(emoji) AS n_replaced,
       string_agg(gap || coalesce(' ' || emoji_name || ' ', ''), '' ORDER BY place) AS text
FROM pieces LEFT JOIN emoji_names USING (emoji)
GROUP BY text_key
