SELECT id, community,
       (num_comments - min(num_comments) OVER whole)
           / nullif(max(num_comments) OVER whole - min(num_comments) OVER whole, 0)
           AS comments_scaled,
       (score - min(score) OVER whole)
           / nullif(max(score) OVER whole - min(score) OVER whole, 0) AS score_scaled,
       0.5 * comments_scaled + 0.5 * score_scaled AS engagement_scaled
FROM posts
WINDOW whole AS (PARTITION BY community)
