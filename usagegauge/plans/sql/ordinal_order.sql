WITH matched AS (
    SELECT r.*, e.email AS employee_email, e.full_name, e.practice, e.level, e.location
    FROM api_requests r LEFT JOIN employees e ON r.email = e.email
)

, levels AS (
    SELECT level, CAST(sum(input_tokens + output_tokens) AS BIGINT) AS total_tokens,
           CAST(sum(cost_usd) AS DOUBLE) AS total_cost, CAST(count(*) AS BIGINT) AS request_count,
           CAST(count(DISTINCT email) AS BIGINT) AS user_count
    FROM matched GROUP BY level
)
SELECT *, CAST(nullif(list_position(['L1', 'L2', 'L3', 'L4', 'L5', 'L6', 'L7', 'L8', 'L9', 'L10'], level), 0) AS INTEGER)
          AS level_rank
FROM levels ORDER BY level_rank ASC NULLS LAST, level ASC NULLS LAST
