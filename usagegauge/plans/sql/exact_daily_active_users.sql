SELECT CAST(event_time AS DATE) AS date, CAST(count(*) AS BIGINT) AS event_count,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM session_info
WHERE event_time IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1
