WITH positive AS (
    SELECT event_count, (epoch_us(ended_at) - epoch_us(started_at)) / 60e6 AS minutes
    FROM sessions WHERE started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at > started_at
)
SELECT CAST((SELECT count(*) FROM sessions) AS BIGINT) AS total_sessions,
       CAST(coalesce(avg(event_count), 0) AS DOUBLE) AS avg_events_per_session,
       CAST(coalesce(avg(minutes), 0) AS DOUBLE) AS avg_duration_minutes,
       CAST(coalesce(quantile_cont(minutes, 0.5), 0) AS DOUBLE) AS median_duration_minutes
FROM positive
