SELECT tool_name, source, CAST(count(*) AS BIGINT) AS decisions,
       CAST(count(*) FILTER (WHERE decision = 'reject') AS BIGINT) AS rejections,
       CAST(count(*) FILTER (WHERE decision = 'reject') AS DOUBLE) / count(*) AS reject_rate
FROM tool_decisions GROUP BY tool_name, source ORDER BY decisions DESC
