-- uses: keyed_posts, cleaned_texts
SELECT id, head.cleaned AS processed_title, body.cleaned AS processed_selftext
FROM keyed_posts JOIN cleaned_texts AS body USING (text_key)
JOIN cleaned_texts AS head ON head.text_key = title_key
