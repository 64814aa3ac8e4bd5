-- uses: post_mentions, scored_posts
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS n_posts,
       count(DISTINCT community) AS n_communities, avg(combined_sentiment) AS sentiment_mean
FROM post_mentions AS a JOIN post_mentions AS b USING (id) JOIN scored_posts USING (id)
WHERE a.entity < b.entity
GROUP BY ALL
