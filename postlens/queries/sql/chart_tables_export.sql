SELECT chart, per_post * count(*) + per_community * count(DISTINCT community) AS n_rows,
       count(DISTINCT community) AS n_communities
FROM posts,
     (VALUES ('sentiment_distribution', 0, 1), ('engagement_vs_sentiment', 1, 0),
             ('sentiment_time_series', 1, 0), ('advanced_metrics', 0, 4),
             ('emotion_distribution', 0, 1), ('prediction_analysis', 1, 0))
         AS charts (chart, per_post, per_community)
GROUP BY chart, per_post, per_community
