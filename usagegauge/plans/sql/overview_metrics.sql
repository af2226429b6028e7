SELECT CAST(count(*) AS BIGINT) AS total_requests,
       CAST(coalesce(sum(input_tokens + output_tokens), 0) AS BIGINT) AS total_tokens,
       CAST(coalesce(sum(input_tokens), 0) AS BIGINT) AS total_input_tokens,
       CAST(coalesce(sum(output_tokens), 0) AS BIGINT) AS total_output_tokens,
       CAST(coalesce(sum(cost_usd), 0) AS DOUBLE) AS total_cost_usd,
       CAST(coalesce(avg(duration_ms), 0) AS DOUBLE) AS avg_latency_ms,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
       CAST(count(DISTINCT session_id) AS BIGINT) AS unique_sessions
FROM api_requests
