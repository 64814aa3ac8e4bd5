-- uses: keyed_posts, text_entities
SELECT id, text_field, start_char, end_char, entity, entity_label
FROM (SELECT id, unnest(['title', 'selftext']) AS text_field,
             unnest([title_key, text_key]) AS text_key
      FROM keyed_posts)
JOIN text_entities USING (text_key)
