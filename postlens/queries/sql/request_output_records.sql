-- uses: validate_run_requests, collect_requested_posts
SELECT request_id, count(id) AS total_posts_analyzed, timeframe,
       communities AS communities_analyzed,
       list_sort(list_distinct(list(community))) AS metric_communities,
       if(count(id) = 0, 'No data collected', NULL) AS error
FROM validate_run_requests LEFT JOIN collect_requested_posts USING (request_id)
WHERE status = 'ok'
GROUP BY request_id, timeframe, communities
