WITH r AS (
    SELECT tool_name, count(*) AS total_executions, count(*) FILTER (WHERE success) AS successes,
           avg(duration_ms) AS avg_duration_ms
    FROM tool_results GROUP BY tool_name
), d AS (SELECT DISTINCT tool_name FROM tool_decisions)
SELECT coalesce(d.tool_name, r.tool_name) AS tool_name, CAST(r.total_executions AS BIGINT) AS total_executions,
       CAST(r.avg_duration_ms AS DOUBLE) AS avg_duration_ms,
       CAST(r.successes AS DOUBLE) / r.total_executions AS success_rate
FROM d FULL OUTER JOIN r ON d.tool_name = r.tool_name
ORDER BY total_executions DESC NULLS LAST, tool_name ASC LIMIT 15
