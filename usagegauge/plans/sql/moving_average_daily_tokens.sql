WITH daily AS (
    SELECT CAST("timestamp" AS DATE) AS date, CAST(sum(input_tokens + output_tokens) AS BIGINT) AS total_tokens,
           CAST(sum(cost_usd) AS DOUBLE) AS total_cost
    FROM api_requests GROUP BY 1
)

SELECT date, total_tokens,
       CAST(avg(total_tokens) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) AS moving_avg
FROM daily ORDER BY date
