WITH options AS (
    SELECT request_id, document,
           coalesce(nullif(document -> '$.communities', 'null'),
                    '["zorvabets", "klemstocks", "dunvesting"]') AS names,
           coalesce(nullif(document -> '$.timeframe', 'null'), '"week"') AS frame,
           coalesce(nullif(document -> '$.postLimit', 'null'), '100') AS cap,
           try_cast(cap::VARCHAR AS DOUBLE) AS number
    FROM (SELECT request_id, try_cast(config AS JSON) AS document FROM run_requests)
), checked AS (
    SELECT *,
           CASE
               WHEN (json_type(document) = 'OBJECT' AND len(json_keys(document)) > 0) IS NOT TRUE
                   THEN 'no_input'
               WHEN len([1 FOR member IN json_extract(
                             document, ['clientId', 'clientSecret', 'username', 'password'])
                         IF json_type(member) = 'VARCHAR' AND member::VARCHAR <> '""']) < 4
                   THEN 'missing_credentials'
               WHEN json_type(names) <> 'ARRAY' OR json_array_length(names) NOT BETWEEN 1 AND 10
                    OR list_unique([name::VARCHAR FOR name IN json_extract(names, '$[*]')
                                    IF json_type(name) = 'VARCHAR']) < json_array_length(names)
                   THEN 'bad_communities'
               WHEN (frame ->> '$') NOT IN ('hour', 'day', 'week', 'month', 'year', 'all')
                   THEN 'bad_timeframe'
               WHEN (number BETWEEN 1 AND 1000 AND number = floor(number)) IS NOT TRUE
                   THEN 'bad_limit'
               ELSE 'ok'
           END AS status
    FROM options
)
SELECT request_id, status,
       if(status = 'ok', names ->> '$[*]', NULL) AS communities,
       if(status = 'ok', frame ->> '$', NULL) AS timeframe,
       if(status = 'ok', try_cast(number AS INT), NULL) AS post_limit
FROM checked
