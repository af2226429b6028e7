WITH spent AS (
    SELECT user_id, CAST("timestamp" AS DATE) AS date, "timestamp",
           sum(cost_usd) OVER (PARTITION BY user_id, CAST("timestamp" AS DATE) ORDER BY "timestamp") AS so_far,
           sum(cost_usd) OVER (PARTITION BY user_id, CAST("timestamp" AS DATE)) AS total
    FROM api_requests
)
SELECT user_id, date, min("timestamp") AS crossed_at, CAST(any_value(total) AS DOUBLE) AS total_cost
FROM spent WHERE round(so_far, 9) > 1 GROUP BY 1, 2
