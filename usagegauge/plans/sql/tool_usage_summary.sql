WITH d AS (
    SELECT tool_name, count(*) AS total_decisions,
           count(*) FILTER (WHERE decision = 'accept') AS accepts,
           count(*) FILTER (WHERE decision = 'reject') AS rejects
    FROM tool_decisions GROUP BY tool_name
), r AS (
    SELECT tool_name, count(*) AS total_executions, count(*) FILTER (WHERE success) AS successes,
           avg(duration_ms) AS avg_duration_ms, quantile_cont(duration_ms, 0.95) AS p95_duration_ms
    FROM tool_results GROUP BY tool_name
)
SELECT coalesce(d.tool_name, r.tool_name) AS tool_name,
       CAST(d.total_decisions AS BIGINT) AS total_decisions, CAST(d.accepts AS BIGINT) AS accepts,
       CAST(d.rejects AS BIGINT) AS rejects,
       CAST(d.accepts AS DOUBLE) / d.total_decisions AS accept_rate,
       CAST(r.total_executions AS BIGINT) AS total_executions, CAST(r.successes AS BIGINT) AS successes,
       CAST(r.successes AS DOUBLE) / r.total_executions AS success_rate,
       CAST(r.avg_duration_ms AS DOUBLE) AS avg_duration_ms, CAST(r.p95_duration_ms AS DOUBLE) AS p95_duration_ms
FROM d FULL OUTER JOIN r ON d.tool_name = r.tool_name
ORDER BY total_executions DESC NULLS LAST
