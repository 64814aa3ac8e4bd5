-- uses: listed_pages, listed_posts
WITH pages AS (
    SELECT crawl_id, community, count(*) AS n_pages,
           min(page_no) FILTER (error IS NOT NULL) AS failed_page_no,
           any_value(error ORDER BY page_no, page_id) AS error
    FROM listed_pages GROUP BY ALL
), collected AS (
    SELECT crawl_id, community, count(*) AS n, count(DISTINCT id) AS n_distinct
    FROM listed_posts WHERE is_collected GROUP BY ALL
)
SELECT crawl_id, community, n_pages, coalesce(n, 0) AS n_posts,
       coalesce(n_distinct, 0) AS n_distinct_posts,
       CASE WHEN error IS NULL THEN 'ok' WHEN n > 0 THEN 'partial' ELSE 'failed' END AS status,
       failed_page_no, error
FROM pages LEFT JOIN collected USING (crawl_id, community)
