WITH matched AS (
    SELECT e.practice, t.tool_name, t.duration_ms
    FROM tool_results t LEFT JOIN employees e ON t.email = e.email
)
SELECT CASE grouping(practice, tool_name) WHEN 0 THEN 'detail' WHEN 1 THEN 'practice' ELSE 'total' END AS kind,
       practice, tool_name, CAST(count(*) AS BIGINT) AS usage_count,
       CAST(avg(duration_ms) AS DOUBLE) AS avg_duration_ms
FROM matched GROUP BY ROLLUP (practice, tool_name)
