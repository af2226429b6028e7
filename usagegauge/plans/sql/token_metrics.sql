SELECT model, CAST(sum(input_tokens + output_tokens) AS BIGINT) AS total_tokens,
       CAST(sum(input_tokens) AS BIGINT) AS total_input_tokens, CAST(sum(output_tokens) AS BIGINT) AS total_output_tokens,
       CAST(sum(input_tokens + output_tokens) AS DOUBLE) / count(*) AS avg_tokens_per_request,
       CAST(sum(cost_usd) AS DOUBLE) AS total_cost,
       CAST(sum(cost_usd) AS DOUBLE) / count(*) AS avg_cost_per_request,
       CASE WHEN sum(output_tokens) > 0 THEN CAST(sum(input_tokens) AS DOUBLE) / sum(output_tokens) ELSE 0 END
           AS input_output_ratio
FROM api_requests GROUP BY model
