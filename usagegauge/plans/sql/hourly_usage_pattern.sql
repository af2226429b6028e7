SELECT CAST(hour("timestamp") AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS request_count,
       CAST(sum(input_tokens + output_tokens) AS BIGINT) AS total_tokens,
       CAST(avg(duration_ms) AS DOUBLE) AS avg_latency_ms
FROM api_requests GROUP BY 1 ORDER BY 1
