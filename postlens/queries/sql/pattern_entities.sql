-- Cuts each text into matches and the stretches between them, whose lengths give the spans.
WITH pieces AS (
    SELECT id, text_field, unnest(parts) AS entity, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT id, text_field,
               regexp_extract_all(
                   raw,
                   '\d{4}-\d\d-\d\d|\$\d+([.,]\d+)*|\d+([.,]\d+)*%|\d+([.,]\d+)*|[^$\d]+|\$'
               ) AS parts
        FROM (SELECT id, unnest(['title', 'selftext']) AS text_field,
                     unnest([title, selftext]) AS raw
              FROM posts)
    )
), located AS (
    SELECT *,
           (sum(length(entity)) OVER (PARTITION BY id, text_field ORDER BY place))::INT AS end_char
    FROM pieces
)
SELECT id, text_field, (end_char - length(entity))::INT AS start_char, end_char, entity,
       CASE WHEN regexp_full_match(entity, '\d{4}-\d\d-\d\d') THEN 'DATE'
            WHEN starts_with(entity, '$') THEN 'MONEY'
            WHEN ends_with(entity, '%') THEN 'PERCENT'
            ELSE 'CARDINAL' END AS entity_label
FROM located WHERE regexp_matches(entity, '\d')
