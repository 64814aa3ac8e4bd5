-- uses: scored_posts
SELECT id, community, combined_polarity, combined_compound, combined_sentiment FROM scored_posts
