SELECT tool_name, CAST(count(*) AS BIGINT) AS executions,
       CAST(count(*) FILTER (WHERE success) AS DOUBLE) / count(*) AS success_rate,
       CAST(avg(duration_ms) AS DOUBLE) AS avg_duration_ms
FROM tool_results GROUP BY tool_name ORDER BY executions DESC
