WITH matched AS (
    SELECT s.event_count, e.email, e.full_name, e.practice, e.level
    FROM sessions s LEFT JOIN employees e ON s.email = e.email
)
SELECT email, full_name, practice, level, CAST(count(*) AS BIGINT) AS session_count,
       CAST(sum(event_count) AS BIGINT) AS total_events
FROM matched GROUP BY email, full_name, practice, level
ORDER BY session_count DESC, email ASC NULLS LAST LIMIT 20
