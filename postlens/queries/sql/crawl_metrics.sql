-- uses: listed_posts, text_scores
WITH keyed AS (
    SELECT *, md5(coalesce(title, '')) AS title_key, md5(coalesce(selftext, '')) AS text_key,
           {crawl_id: crawl_id, community: community} AS owner,
           row_number() OVER (ORDER BY page_no, page_id, child_no) AS post_rank
    FROM listed_posts WHERE is_collected
), ranked AS (
-- include: blend_scores
)
-- include: group_statistics
