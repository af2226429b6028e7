WITH daily AS (
    SELECT user_id, CAST("timestamp" AS DATE) AS date, CAST(sum(input_tokens + output_tokens) AS BIGINT) AS total_tokens
    FROM api_requests GROUP BY 1, 2
), z AS (
    SELECT *, (total_tokens - avg(total_tokens) OVER u) / nullif(stddev_samp(total_tokens) OVER u, 0) AS z_score
    FROM daily WINDOW u AS (PARTITION BY user_id)
)
SELECT user_id, date, total_tokens, z_score, coalesce(abs(z_score) > 2.5, false) AS is_anomaly FROM z
