-- uses: scored_posts, community_trend_lines
SELECT id, community, combined_sentiment, comments, score, slope, intercept,
       intercept + slope * combined_sentiment AS fitted_comments
FROM scored_posts JOIN community_trend_lines USING (community)
