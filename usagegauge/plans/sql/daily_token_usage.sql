SELECT CAST("timestamp" AS DATE) AS date, CAST(sum(input_tokens) AS BIGINT) AS input_tokens,
       CAST(sum(output_tokens) AS BIGINT) AS output_tokens,
       CAST(sum(input_tokens + output_tokens) AS BIGINT) AS total_tokens,
       CAST(sum(cost_usd) AS DOUBLE) AS total_cost, CAST(count(*) AS BIGINT) AS request_count,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(avg(duration_ms) AS DOUBLE) AS avg_latency_ms
FROM api_requests GROUP BY 1 ORDER BY 1
