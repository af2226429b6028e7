WITH turns AS (
    SELECT session_id, "timestamp" AS started_at,
           lead("timestamp") OVER (PARTITION BY session_id ORDER BY "timestamp") AS next_at
    FROM (SELECT DISTINCT session_id, "timestamp" FROM user_prompts WHERE session_id <> '')
),
happened AS (
    SELECT session_id, "timestamp", 'prompt' AS what, 0 AS tokens, 0.0 AS cost, false AS failed FROM user_prompts
    UNION ALL SELECT session_id, "timestamp", 'request', input_tokens + output_tokens, cost_usd, false FROM api_requests
    UNION ALL SELECT session_id, "timestamp", 'tool', 0, 0.0, NOT success FROM tool_results
    UNION ALL SELECT session_id, "timestamp", 'error', 0, 0.0, false FROM api_errors
)
SELECT t.session_id, t.started_at,
       CAST(count(*) FILTER (what = 'prompt') AS BIGINT) AS prompt_count,
       CAST(count(*) FILTER (what = 'request') AS BIGINT) AS request_count,
       CAST(sum(tokens) AS BIGINT) AS total_tokens, CAST(sum(cost) AS DOUBLE) AS total_cost,
       CAST(count(*) FILTER (what = 'tool') AS BIGINT) AS tool_runs,
       CAST(count(*) FILTER (failed) AS BIGINT) AS failed_tool_runs,
       CAST(count(*) FILTER (what = 'error') AS BIGINT) AS error_count,
       epoch_us(max(h."timestamp") - t.started_at) / 1e6 AS duration_seconds
FROM turns t JOIN happened h ON h.session_id = t.session_id AND h."timestamp" >= t.started_at
     AND (t.next_at IS NULL OR h."timestamp" < t.next_at)
GROUP BY t.session_id, t.started_at
