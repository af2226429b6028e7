SELECT CAST("timestamp" AS DATE) AS date, CAST(count(*) AS BIGINT) AS request_count,
       CAST(sum(input_tokens + output_tokens) AS BIGINT) AS total_tokens,
       CAST(sum(cost_usd) AS DOUBLE) AS total_cost,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM api_requests GROUP BY 1 ORDER BY 1
