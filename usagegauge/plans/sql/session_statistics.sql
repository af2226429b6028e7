WITH timed AS (
    SELECT event_count, epoch_us(ended_at) - epoch_us(started_at) AS us
    FROM sessions WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS total_sessions,
       CAST(coalesce(avg(event_count), 0) AS DOUBLE) AS avg_events_per_session,
       CAST(coalesce(avg(us / 60e6), 0) AS DOUBLE) AS avg_duration_minutes,
       CAST(coalesce(max(us / 60e6), 0) AS DOUBLE) AS max_duration_minutes,
       CAST(coalesce(quantile_cont(event_count, 0.5), 0) AS DOUBLE) AS median_events
FROM timed
