SELECT e.practice, t.tool_name, CAST(count(*) AS BIGINT) AS usage_count,
       CAST(avg(t.duration_ms) AS DOUBLE) AS avg_duration_ms
FROM tool_results t LEFT JOIN employees e ON t.email = e.email
GROUP BY e.practice, t.tool_name ORDER BY e.practice ASC NULLS LAST, usage_count DESC
