SELECT error_type, CAST(count(*) AS BIGINT) AS error_count
FROM (SELECT unnest(errors) AS error_type FROM flagged)
GROUP BY error_type ORDER BY error_count DESC, error_type
