-- uses: community_metrics
FROM community_metrics
