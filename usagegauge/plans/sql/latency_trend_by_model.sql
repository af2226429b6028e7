WITH daily AS (
    SELECT model, CAST("timestamp" AS DATE) AS date, CAST(count(*) AS BIGINT) AS request_count,
           CAST(avg(duration_ms) AS DOUBLE) AS avg_latency_ms,
           CAST(quantile_cont(duration_ms, 0.95) AS DOUBLE) AS p95_latency_ms
    FROM api_requests GROUP BY 1, 2
)
SELECT *, avg(avg_latency_ms) OVER (PARTITION BY model ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
          AS moving_avg_latency_ms
FROM daily
