WITH daily AS (
    SELECT CAST("timestamp" AS DATE) AS date, CAST(sum(input_tokens + output_tokens) AS BIGINT) AS total_tokens,
           CAST(sum(cost_usd) AS DOUBLE) AS total_cost
    FROM api_requests GROUP BY 1
)

, stats AS (SELECT avg(total_tokens) AS mean, stddev_samp(total_tokens) AS sd FROM daily)
SELECT date, total_tokens,
       CASE WHEN sd > 0 THEN (total_tokens - mean) / sd END AS z_score,
       coalesce(CASE WHEN sd > 0 THEN abs((total_tokens - mean) / sd) > 2.5 END, false) AS is_anomaly
FROM daily, stats ORDER BY date
