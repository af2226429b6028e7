WITH candidates AS (
    SELECT DISTINCT r.user_id, e.email, r.email = e.email AS exact
    FROM api_requests r JOIN employees e ON lower(r.email) = lower(e.email)
),
chosen AS (
    SELECT user_id, coalesce(min(email) FILTER (exact), min(email)) AS roster_email, bool_or(exact) AS exact
    FROM candidates GROUP BY user_id
)
SELECT r.user_id, c.roster_email, CASE WHEN c.exact THEN 'exact' WHEN c.roster_email IS NOT NULL THEN 'case' ELSE 'none' END AS match,
       any_value(e.practice) AS practice, CAST(count(*) AS BIGINT) AS request_count,
       CAST(sum(r.input_tokens + r.output_tokens) AS BIGINT) AS total_tokens, CAST(sum(r.cost_usd) AS DOUBLE) AS total_cost,
       CAST(count(*) FILTER (c.roster_email IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM employees x WHERE x.email = r.email)) AS BIGINT) AS recovered_requests
FROM api_requests r LEFT JOIN chosen c USING (user_id) LEFT JOIN employees e ON e.email = c.roster_email
GROUP BY r.user_id, c.roster_email, c.exact
