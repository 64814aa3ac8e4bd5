-- uses: collect_requested_posts, scored_posts
WITH ranked AS (
    SELECT {request_id: request_id, community: community} AS owner, *
    FROM (SELECT request_id, id, post_rank FROM collect_requested_posts)
    JOIN scored_posts USING (id)
)
-- include: group_statistics
