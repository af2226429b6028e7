WITH matched AS (
    SELECT r.*, e.email AS e_email, e.full_name, e.practice, e.level
    FROM api_requests r LEFT JOIN employees e ON r.email = e.email
)
SELECT e_email AS email, full_name, practice, level,
       CAST(sum(cost_usd) AS DOUBLE) AS total_cost,
       CAST(sum(input_tokens + output_tokens) AS BIGINT) AS total_tokens,
       CAST(count(*) AS BIGINT) AS request_count
FROM matched GROUP BY e_email, full_name, practice, level
ORDER BY total_cost DESC, email ASC NULLS LAST LIMIT 10
