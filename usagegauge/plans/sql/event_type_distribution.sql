SELECT coalesce(body, '') AS body, CAST(count(*) AS BIGINT) AS event_count
FROM events GROUP BY 1 ORDER BY event_count DESC, body
