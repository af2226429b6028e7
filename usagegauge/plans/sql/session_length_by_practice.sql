WITH matched AS (
    SELECT s.*, e.practice FROM sessions s LEFT JOIN employees e ON s.email = e.email
)
SELECT practice, CAST(count(*) AS BIGINT) AS session_count,
       CAST(avg(event_count) AS DOUBLE) AS avg_events_per_session,
       CAST(avg(CASE WHEN started_at IS NOT NULL AND ended_at IS NOT NULL
                     THEN (epoch_us(ended_at) - epoch_us(started_at)) / 60e6 END) AS DOUBLE) AS avg_duration_minutes
FROM matched GROUP BY practice ORDER BY session_count DESC
