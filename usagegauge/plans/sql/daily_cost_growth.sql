WITH daily AS (
    SELECT CAST("timestamp" AS DATE) AS date, CAST(sum(input_tokens + output_tokens) AS BIGINT) AS total_tokens,
           CAST(sum(cost_usd) AS DOUBLE) AS total_cost
    FROM api_requests GROUP BY 1
)

SELECT date, total_cost,
       (total_cost - lag(total_cost) OVER w) / nullif(lag(total_cost) OVER w, 0) AS growth
FROM daily WINDOW w AS (ORDER BY date) ORDER BY date
