SELECT model, CAST(count(*) AS BIGINT) AS request_count,
       CAST(avg(input_tokens + output_tokens) AS DOUBLE) AS avg_tokens_per_request,
       CAST(avg(cost_usd) AS DOUBLE) AS avg_cost_per_request,
       sum(cost_usd) / nullif(CAST(sum(input_tokens + output_tokens) AS DOUBLE), 0) * 1000 AS cost_per_1k_tokens,
       avg(CAST(output_tokens AS DOUBLE) / nullif(input_tokens, 0)) AS output_input_ratio,
       avg(CAST(duration_ms AS DOUBLE) / nullif(output_tokens, 0)) AS ms_per_output_token
FROM api_requests GROUP BY model ORDER BY request_count DESC
