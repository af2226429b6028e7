SELECT status_code, error_message, CAST(count(*) AS BIGINT) AS error_count,
       CAST(count(DISTINCT session_id) AS BIGINT) AS affected_sessions
FROM api_errors GROUP BY status_code, error_message ORDER BY error_count DESC
