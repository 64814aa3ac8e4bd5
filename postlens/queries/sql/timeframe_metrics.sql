-- uses: framed_posts, scored_posts
WITH ranked AS (
    SELECT {timeframe: timeframe, community: community} AS owner, *
    FROM framed_posts JOIN scored_posts USING (id)
)
-- include: group_statistics
