SELECT CAST(dayofweek("timestamp") AS INTEGER) AS day_of_week, CAST(hour("timestamp") AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS request_count,
       CAST(sum(input_tokens + output_tokens) AS BIGINT) AS total_tokens
FROM api_requests GROUP BY 1, 2 ORDER BY 1, 2
