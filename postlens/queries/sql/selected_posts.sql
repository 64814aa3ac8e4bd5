-- uses: framed_posts, normalize_posts
SELECT normalize_posts.*, post_rank::INT AS post_rank
FROM normalize_posts JOIN framed_posts USING (id)
WHERE timeframe = 'week' AND post_rank <= 100
    AND community IN ('zorvabets', 'klemstocks', 'dunvesting')
