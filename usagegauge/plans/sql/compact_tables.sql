SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(item_count AS BIGINT) AS item_count FROM (
    SELECT 'api_requests' AS table_name, count(*) AS row_count, count(*) AS item_count FROM api_requests
    UNION ALL SELECT 'tool_decisions', count(*), count(*) FROM tool_decisions
    UNION ALL SELECT 'tool_results', count(*), count(*) FROM tool_results
    UNION ALL SELECT 'user_prompts', count(*), count(*) FROM user_prompts
    UNION ALL SELECT 'api_errors', count(*), count(*) FROM api_errors
    UNION ALL SELECT 'sessions', count(*), coalesce(sum(event_count), 0) FROM sessions
    UNION ALL SELECT 'daily_usage', count(DISTINCT CAST("timestamp" AS DATE)), count(*) FROM api_requests
)
