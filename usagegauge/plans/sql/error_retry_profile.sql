WITH g AS (
    SELECT status_code, attempt, count(*) AS n, count(DISTINCT session_id) AS sessions
    FROM api_errors GROUP BY status_code, attempt
)
SELECT status_code, attempt, CAST(n AS BIGINT) AS error_count, CAST(sessions AS BIGINT) AS affected_sessions,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY status_code) AS status_share
FROM g ORDER BY status_code ASC NULLS LAST, attempt ASC NULLS LAST
