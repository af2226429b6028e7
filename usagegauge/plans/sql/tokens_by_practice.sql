WITH matched AS (
    SELECT r.*, e.email AS employee_email, e.full_name, e.practice, e.level, e.location
    FROM api_requests r LEFT JOIN employees e ON r.email = e.email
)

SELECT practice, CAST(sum(input_tokens + output_tokens) AS BIGINT) AS total_tokens,
       CAST(sum(cost_usd) AS DOUBLE) AS total_cost, CAST(count(*) AS BIGINT) AS request_count,
       CAST(sum(input_tokens + output_tokens) AS DOUBLE) / count(*) AS avg_tokens_per_request
FROM matched GROUP BY practice ORDER BY total_tokens DESC
