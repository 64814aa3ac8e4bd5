-- uses: framed_posts, scored_posts
WITH ranked AS (
    SELECT {community: community} AS owner, *
    FROM framed_posts JOIN scored_posts USING (id)
    WHERE timeframe = 'week' AND post_rank <= 100
)
-- include: group_statistics
