-- uses: keyed_posts, text_markers
SELECT id, n_agreement, n_disagreement, stance FROM keyed_posts JOIN text_markers USING (text_key)
