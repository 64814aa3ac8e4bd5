-- uses: post_mentions, scored_posts
SELECT community, entity, entity_label, sum(n_mentions)::BIGINT AS n_mentions, count(*) AS n_posts,
       avg(combined_sentiment) AS sentiment_mean, stddev_samp(combined_sentiment) AS sentiment_std,
       coalesce(sum(score), 0)::BIGINT AS total_score
FROM post_mentions JOIN scored_posts USING (id)
GROUP BY ALL
