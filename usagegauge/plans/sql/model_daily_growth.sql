WITH daily AS (
    SELECT model, CAST("timestamp" AS DATE) AS date, CAST(sum(input_tokens + output_tokens) AS BIGINT) AS total_tokens
    FROM api_requests GROUP BY 1, 2
)
SELECT model, date, total_tokens,
       (total_tokens - lag(total_tokens) OVER w) / nullif(CAST(lag(total_tokens) OVER w AS DOUBLE), 0) AS growth
FROM daily WINDOW w AS (PARTITION BY model ORDER BY date)
