-- uses: scored_posts
WITH points AS (SELECT id, community AS owner, combined_sentiment AS x FROM scored_posts)
SELECT id, owner AS community, x AS combined_sentiment, if(x < low, 'low', 'high') AS side,
       if(x < low, low, high) AS fence
FROM (
-- include: box_fences
)
WHERE is_outlier
