-- uses: scored_posts
SELECT community, count(*) AS n_posts,
       if(max(x) - min(x) >= 1e-9, regr_slope(comments, x), NULL) AS slope,
       if(max(x) - min(x) >= 1e-9, regr_intercept(comments, x), NULL) AS intercept
FROM (SELECT community, comments, if(comments IS NULL, NULL, combined_sentiment) AS x
      FROM scored_posts)
GROUP BY community
