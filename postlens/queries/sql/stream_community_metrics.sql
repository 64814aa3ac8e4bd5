-- uses: scored_fetches
WITH ranked AS (
    SELECT {community: community} AS owner, *,
           row_number() OVER (ORDER BY score DESC NULLS LAST, id) AS post_rank
    FROM scored_fetches WHERE is_latest
)
-- include: group_statistics
