-- uses: keyed_posts, emoji_texts
SELECT id, head.text AS title_text, body.text AS body_text,
       (head.n_replaced + body.n_replaced)::INT AS n_replaced
FROM keyed_posts JOIN emoji_texts AS body USING (text_key)
JOIN emoji_texts AS head ON head.text_key = title_key
