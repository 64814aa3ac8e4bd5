-- uses: keyed_posts, text_markers
SELECT community, count(*) AS n_posts, avg(joy) AS joy, avg(anger) AS anger, avg(fear) AS fear,
       avg(surprise) AS surprise
FROM keyed_posts JOIN text_markers USING (text_key)
GROUP BY community
