WITH active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', "timestamp") AS DATE) AS week FROM api_requests
    WHERE "timestamp" >= DATE '2026-01-01' AND "timestamp" < DATE '2026-04-01'
),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id
),
sizes AS (
    SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week
)
SELECT s.cohort_week, CAST(w.n AS INTEGER) AS weeks_since, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(count(a.user_id) AS BIGINT) AS active_users, count(a.user_id) / CAST(s.cohort_size AS DOUBLE) AS retention
FROM sizes s JOIN range(0, 15) AS w(n) ON s.cohort_week + CAST(7 * w.n AS INTEGER) <= DATE '2026-03-30'
LEFT JOIN cohorts c ON c.cohort_week = s.cohort_week
LEFT JOIN active a ON a.user_id = c.user_id AND a.week = s.cohort_week + CAST(7 * w.n AS INTEGER)
GROUP BY s.cohort_week, w.n, s.cohort_size
