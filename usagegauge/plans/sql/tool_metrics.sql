SELECT CAST((SELECT count(*) FROM tool_decisions) AS BIGINT) AS total_tool_decisions,
       CAST((SELECT count(*) FROM tool_results) AS BIGINT) AS total_tool_executions,
       coalesce((SELECT CAST(count(*) FILTER (WHERE decision = 'accept') AS DOUBLE) / nullif(count(*), 0)
                 FROM tool_decisions), 0) AS overall_accept_rate,
       coalesce((SELECT CAST(count(*) FILTER (WHERE success) AS DOUBLE) / nullif(count(*), 0)
                 FROM tool_results), 0) AS overall_success_rate,
       coalesce((SELECT CAST(avg(duration_ms) AS DOUBLE) FROM tool_results), 0) AS avg_tool_duration_ms
