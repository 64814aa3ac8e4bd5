-- uses: scored_posts
SELECT id, title_compound, text_compound FROM scored_posts
