-- uses: framed_posts
SELECT timeframe, id, community, post_rank::INT AS post_rank, score, n_in_frame
FROM framed_posts JOIN posts USING (id)
WHERE post_rank <= 100
