SELECT CAST(count(*) AS BIGINT) AS prompt_count, CAST(coalesce(quantile_cont(prompt_length, 0.5), 0) AS DOUBLE) AS p50, CAST(coalesce(quantile_cont(prompt_length, 0.75), 0) AS DOUBLE) AS p75, CAST(coalesce(quantile_cont(prompt_length, 0.9), 0) AS DOUBLE) AS p90, CAST(coalesce(quantile_cont(prompt_length, 0.95), 0) AS DOUBLE) AS p95, CAST(coalesce(quantile_cont(prompt_length, 0.99), 0) AS DOUBLE) AS p99 FROM user_prompts
