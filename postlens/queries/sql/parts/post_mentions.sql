-- uses: post_entities
SELECT id, entity, entity_label, count(*) AS n_mentions FROM post_entities GROUP BY ALL
