-- uses: keyed_fetches, text_entities
SELECT time_bucket(INTERVAL 6 HOURS, fetched_at) - to_hours(earlier) AS window_start, entity,
       count(DISTINCT id) AS n_posts, count(DISTINCT community) AS n_communities
FROM (SELECT id, community, fetched_at, unnest([title_key, text_key]) AS text_key
      FROM keyed_fetches)
JOIN text_entities USING (text_key), range(0, 24, 6) AS starts (earlier)
GROUP BY ALL
