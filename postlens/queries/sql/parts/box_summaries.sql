SELECT unnest(owner), count(*) AS n_posts, q1, median, q3,
       least(q1, min(x) FILTER (NOT is_outlier)) AS whisker_low,
       greatest(q3, max(x) FILTER (NOT is_outlier)) AS whisker_high,
       count(*) FILTER (is_outlier) AS n_outliers
FROM (
-- include: box_fences
)
GROUP BY owner, q1, median, q3
