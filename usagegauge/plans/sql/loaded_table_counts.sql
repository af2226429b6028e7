SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (
    SELECT 'employees' AS table_name, (SELECT count(*) FROM employees) AS row_count
    UNION ALL SELECT 'sessions', (SELECT count(*) FROM sessions)
    UNION ALL SELECT 'api_requests', (SELECT count(*) FROM api_requests)
    UNION ALL SELECT 'tool_decisions', (SELECT count(*) FROM tool_decisions)
    UNION ALL SELECT 'tool_results', (SELECT count(*) FROM tool_results)
    UNION ALL SELECT 'user_prompts', (SELECT count(*) FROM user_prompts)
    UNION ALL SELECT 'api_errors', (SELECT count(*) FROM api_errors)
)
