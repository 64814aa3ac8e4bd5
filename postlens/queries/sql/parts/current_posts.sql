-- uses: scored_posts, scored_fetches
-- Each post's latest fetch, or else its archived row.
FROM scored_fetches WHERE is_latest
UNION ALL BY NAME
FROM scored_posts ANTI JOIN scored_fetches USING (id)
