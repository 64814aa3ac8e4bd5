-- uses: listed_pages
-- The usable children of good pages, and whether they came before their crawl's first failure.
SELECT page_id, child_no::INT AS child_no, crawl_id, page_no, fetched_at,
       n_failures = 0 AS is_collected,
       child ->> '$.data.id' AS id, community,
       child ->> '$.data.title' AS title,
       child ->> '$.data.selftext' AS selftext,
       (child ->> '$.data.score')::BIGINT AS score,
       (child ->> '$.data.num_comments')::BIGINT AS comments,
       make_timestamp(((child ->> '$.data.created_utc')::DOUBLE * 1e6)::BIGINT) AS created_utc,
       child ->> '$.data.url' AS url,
       coalesce(child ->> '$.data.author', 'None') AS author,
       (child ->> '$.data.upvote_ratio')::DOUBLE AS upvote_ratio
FROM (
    SELECT *, unnest(children) AS child, generate_subscripts(children, 1) AS child_no
    FROM (SELECT *, count(error) OVER (PARTITION BY crawl_id, community ORDER BY page_no, page_id)
                    AS n_failures
          FROM listed_pages)
)
WHERE id IS NOT NULL AND created_utc IS NOT NULL
