-- uses: scored_posts, text_markers
SELECT community, stance, count(*) AS n_posts,
       count(*) / sum(count(*)) OVER (PARTITION BY community) AS post_share,
       avg(combined_sentiment) AS sentiment_mean, avg(score) AS score_mean,
       avg(comments) AS comments_mean
FROM scored_posts JOIN text_markers USING (text_key)
GROUP BY community, stance
