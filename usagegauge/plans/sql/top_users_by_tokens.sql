WITH matched AS (
    SELECT r.*, e.email AS e_email, e.full_name, e.practice, e.level, e.location
    FROM api_requests r LEFT JOIN employees e ON r.email = e.email
)
SELECT e_email AS email, full_name, practice, level, location,
       CAST(sum(input_tokens + output_tokens) AS BIGINT) AS total_tokens,
       CAST(sum(cost_usd) AS DOUBLE) AS total_cost, CAST(count(*) AS BIGINT) AS request_count,
       CAST(count(DISTINCT session_id) AS BIGINT) AS session_count
FROM matched GROUP BY e_email, full_name, practice, level, location
ORDER BY total_tokens DESC, email ASC NULLS LAST LIMIT 10
