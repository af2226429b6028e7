WITH roster AS (SELECT * FROM staff_roster),
rules AS (
    SELECT 'employees' AS table_name, 'primary_key' AS rule,
           (SELECT count(*) FROM roster WHERE email IS NULL)
           + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM roster WHERE email IS NOT NULL
                                               GROUP BY email HAVING count(*) > 1)) AS violations
    UNION ALL SELECT 'employees', 'not_null:email', count(*) FILTER (WHERE email IS NULL) FROM roster
    UNION ALL SELECT 'employees', 'not_null:full_name', count(*) FILTER (WHERE full_name IS NULL) FROM roster
    UNION ALL SELECT 'employees', 'not_null:practice', count(*) FILTER (WHERE practice IS NULL) FROM roster
    UNION ALL SELECT 'employees', 'not_null:level', count(*) FILTER (WHERE level IS NULL) FROM roster
    UNION ALL SELECT 'employees', 'not_null:location', count(*) FILTER (WHERE location IS NULL) FROM roster
    UNION ALL SELECT 'sessions', 'primary_key',
           (SELECT count(*) FROM sessions WHERE session_id IS NULL)
           + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM sessions WHERE session_id IS NOT NULL
                                               GROUP BY session_id HAVING count(*) > 1))
    UNION ALL SELECT 'sessions', 'not_null:session_id', count(*) FILTER (WHERE session_id IS NULL) FROM sessions
    UNION ALL SELECT 'sessions', 'not_null:user_id', count(*) FILTER (WHERE user_id IS NULL) FROM sessions
    UNION ALL SELECT 'sessions', 'foreign_key', count(*) FROM sessions s
           WHERE s.email IS NOT NULL AND NOT EXISTS (SELECT 1 FROM roster r WHERE r.email = s.email)
    UNION ALL SELECT 'api_requests', 'not_null:session_id', count(*) FILTER (WHERE session_id IS NULL) FROM x_api_requests
    UNION ALL SELECT 'api_requests', 'not_null:user_id', count(*) FILTER (WHERE user_id IS NULL) FROM x_api_requests
    UNION ALL SELECT 'api_requests', 'not_null:timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM x_api_requests
    UNION ALL SELECT 'api_requests', 'not_null:model', count(*) FILTER (WHERE model IS NULL) FROM x_api_requests
    UNION ALL SELECT 'api_requests', 'not_null:input_tokens', count(*) FILTER (WHERE input_tokens IS NULL) FROM x_api_requests
    UNION ALL SELECT 'api_requests', 'not_null:output_tokens', count(*) FILTER (WHERE output_tokens IS NULL) FROM x_api_requests
    UNION ALL SELECT 'api_requests', 'not_null:cost_usd', count(*) FILTER (WHERE cost_usd IS NULL) FROM x_api_requests
    UNION ALL SELECT 'api_requests', 'not_null:duration_ms', count(*) FILTER (WHERE duration_ms IS NULL) FROM x_api_requests
    UNION ALL SELECT 'tool_decisions', 'not_null:session_id', count(*) FILTER (WHERE session_id IS NULL) FROM x_tool_decisions
    UNION ALL SELECT 'tool_decisions', 'not_null:user_id', count(*) FILTER (WHERE user_id IS NULL) FROM x_tool_decisions
    UNION ALL SELECT 'tool_decisions', 'not_null:timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM x_tool_decisions
    UNION ALL SELECT 'tool_decisions', 'not_null:tool_name', count(*) FILTER (WHERE tool_name IS NULL) FROM x_tool_decisions
    UNION ALL SELECT 'tool_decisions', 'not_null:decision', count(*) FILTER (WHERE decision IS NULL) FROM x_tool_decisions
    UNION ALL SELECT 'tool_results', 'not_null:session_id', count(*) FILTER (WHERE session_id IS NULL) FROM x_tool_results
    UNION ALL SELECT 'tool_results', 'not_null:user_id', count(*) FILTER (WHERE user_id IS NULL) FROM x_tool_results
    UNION ALL SELECT 'tool_results', 'not_null:timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM x_tool_results
    UNION ALL SELECT 'tool_results', 'not_null:tool_name', count(*) FILTER (WHERE tool_name IS NULL) FROM x_tool_results
    UNION ALL SELECT 'tool_results', 'not_null:success', count(*) FILTER (WHERE success IS NULL) FROM x_tool_results
    UNION ALL SELECT 'tool_results', 'not_null:duration_ms', count(*) FILTER (WHERE duration_ms IS NULL) FROM x_tool_results
    UNION ALL SELECT 'user_prompts', 'not_null:session_id', count(*) FILTER (WHERE session_id IS NULL) FROM x_user_prompts
    UNION ALL SELECT 'user_prompts', 'not_null:user_id', count(*) FILTER (WHERE user_id IS NULL) FROM x_user_prompts
    UNION ALL SELECT 'user_prompts', 'not_null:timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM x_user_prompts
    UNION ALL SELECT 'user_prompts', 'not_null:prompt_length', count(*) FILTER (WHERE prompt_length IS NULL) FROM x_user_prompts
    UNION ALL SELECT 'api_errors', 'not_null:session_id', count(*) FILTER (WHERE session_id IS NULL) FROM x_api_errors
    UNION ALL SELECT 'api_errors', 'not_null:user_id', count(*) FILTER (WHERE user_id IS NULL) FROM x_api_errors
    UNION ALL SELECT 'api_errors', 'not_null:timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM x_api_errors
)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM rules
