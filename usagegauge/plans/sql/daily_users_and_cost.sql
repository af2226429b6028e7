SELECT CAST("timestamp" AS DATE) AS date, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(sum(cost_usd) AS DOUBLE) AS total_cost
FROM api_requests
WHERE CAST("timestamp" AS DATE) >= DATE '2026-01-01'
GROUP BY 1 ORDER BY 1
