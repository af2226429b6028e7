SELECT model, CAST(coalesce(quantile_cont(duration_ms, 0.5), 0) AS DOUBLE) AS p50, CAST(coalesce(quantile_cont(duration_ms, 0.75), 0) AS DOUBLE) AS p75, CAST(coalesce(quantile_cont(duration_ms, 0.9), 0) AS DOUBLE) AS p90, CAST(coalesce(quantile_cont(duration_ms, 0.95), 0) AS DOUBLE) AS p95, CAST(coalesce(quantile_cont(duration_ms, 0.99), 0) AS DOUBLE) AS p99
FROM api_requests GROUP BY model
