-- Each listing page once, with its children if it is good and its error if it is not.
SELECT *,
       CASE WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status <> 200 THEN 'http_' || http_status
            WHEN children IS NULL THEN 'bad_payload' END AS error
FROM (
    SELECT * EXCLUDE (document),
           CASE WHEN http_status = 200 AND json_type(document, '$.data.children') = 'ARRAY'
                THEN json_extract(document, '$.data.children[*]') END AS children
    FROM (SELECT DISTINCT * EXCLUDE (payload), try_cast(payload AS JSON) AS document
          FROM listing_pages)
)
