-- uses: post_entities
SELECT (row_number() OVER (ORDER BY count(*) DESC, entity))::INT AS entity_rank, entity,
       count(*) AS n_mentions
FROM post_entities WHERE text_field = 'selftext'
GROUP BY entity
QUALIFY entity_rank <= 10
