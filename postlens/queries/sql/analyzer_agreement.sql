-- uses: scored_posts
SELECT community, count(*) AS n_posts,
       if(least(max(p) - min(p), max(c) - min(c)) < 1e-9, NULL, corr(p, c)) AS correlation,
       avg(abs(p - c)) AS mean_gap,
       count(*) FILTER (p > 1e-9 AND c < -1e-9 OR c > 1e-9 AND p < -1e-9) AS n_opposed,
       count(*) FILTER (NOT is_rated) AS n_unrated
FROM (SELECT community, combined_polarity AS p, combined_compound AS c, is_rated FROM scored_posts)
GROUP BY community
