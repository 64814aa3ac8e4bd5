-- uses: scored_posts
SELECT id, title_polarity, text_polarity, title_hits, text_hits FROM scored_posts
