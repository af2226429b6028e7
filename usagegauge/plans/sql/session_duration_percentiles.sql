WITH timed AS (
    SELECT (epoch_us(ended_at) - epoch_us(started_at)) / 60e6 AS minutes
    FROM sessions WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS session_count, CAST(coalesce(quantile_cont(minutes, 0.5), 0) AS DOUBLE) AS p50, CAST(coalesce(quantile_cont(minutes, 0.75), 0) AS DOUBLE) AS p75, CAST(coalesce(quantile_cont(minutes, 0.9), 0) AS DOUBLE) AS p90, CAST(coalesce(quantile_cont(minutes, 0.95), 0) AS DOUBLE) AS p95, CAST(coalesce(quantile_cont(minutes, 0.99), 0) AS DOUBLE) AS p99 FROM timed
