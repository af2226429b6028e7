WITH weeks AS (
    SELECT DISTINCT email, CAST(date_trunc('week', CAST("timestamp" AS DATE)) AS DATE) AS week_start
    FROM api_requests WHERE email IS NOT NULL
), firsts AS (
    SELECT email, min(week_start) AS first_week FROM weeks GROUP BY email
), g AS (
    SELECT e.practice, w.week_start, count(*) AS active_users,
           count(*) FILTER (WHERE w.week_start = f.first_week) AS new_users
    FROM weeks w JOIN firsts f ON w.email = f.email LEFT JOIN employees e ON w.email = e.email
    GROUP BY e.practice, w.week_start
)
SELECT practice, week_start, CAST(active_users AS BIGINT) AS active_users, CAST(new_users AS BIGINT) AS new_users,
       CAST(sum(new_users) OVER (PARTITION BY practice ORDER BY week_start
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_users
FROM g ORDER BY practice ASC NULLS LAST, week_start
