WITH matched AS (
    SELECT r.*, e.email AS employee_email, e.full_name, e.practice, e.level, e.location
    FROM api_requests r LEFT JOIN employees e ON r.email = e.email
)

, practices AS (
    SELECT practice, CAST(sum(input_tokens + output_tokens) AS BIGINT) AS total_tokens
    FROM matched GROUP BY practice
)
SELECT practice, total_tokens, total_tokens / nullif(CAST(sum(total_tokens) OVER () AS DOUBLE), 0) AS share
FROM practices ORDER BY total_tokens DESC
