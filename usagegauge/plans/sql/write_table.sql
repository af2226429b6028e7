SELECT 'api_requests' AS table_name, 'append' AS mode, CAST(count(*) AS BIGINT) AS rows_written
FROM x_api_requests
