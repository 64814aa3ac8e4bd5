-- uses: scored_posts
SELECT *, min(sentiment) OVER () AS axis_min, max(sentiment) OVER () AS axis_max
FROM (SELECT id, unnest(['polarity', 'compound']) AS analyzer, community,
             unnest([combined_polarity, combined_compound]) AS sentiment
      FROM scored_posts)
