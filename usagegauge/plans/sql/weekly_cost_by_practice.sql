WITH matched AS (
    SELECT r.*, e.email AS employee_email, e.full_name, e.practice, e.level, e.location
    FROM api_requests r LEFT JOIN employees e ON r.email = e.email
)

, weekly AS (
    SELECT practice, CAST(date_trunc('week', CAST("timestamp" AS DATE)) AS DATE) AS week_start,
           CAST(sum(cost_usd) AS DOUBLE) AS total_cost, CAST(count(*) AS BIGINT) AS request_count,
           CAST(sum(input_tokens + output_tokens) AS BIGINT) AS total_tokens
    FROM matched GROUP BY 1, 2
)
SELECT practice, week_start, total_cost, request_count, total_tokens,
       (total_cost - lag(total_cost) OVER w) / nullif(lag(total_cost) OVER w, 0) AS growth
FROM weekly WINDOW w AS (PARTITION BY practice ORDER BY week_start)
