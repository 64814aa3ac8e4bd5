-- uses: keyed_posts, text_markers
SELECT id, joy, anger, fear, surprise FROM keyed_posts JOIN text_markers USING (text_key)
