-- uses: post_entities
SELECT *, row_number() OVER (ORDER BY n_mentions DESC, entity_key) AS frequency_rank
FROM (SELECT entity || ' (' || entity_label || ')' AS entity_key, count(*) AS n_mentions,
             count(DISTINCT id) AS n_posts
      FROM post_entities GROUP BY ALL)
