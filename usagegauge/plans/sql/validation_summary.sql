SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(*) FILTER (WHERE is_valid) AS BIGINT) AS valid_records,
       CAST(count(*) FILTER (WHERE NOT is_valid) AS BIGINT) AS invalid_records,
       CAST(coalesce(sum(len(warnings)), 0) AS BIGINT) AS warnings_count,
       coalesce(CAST(count(*) FILTER (WHERE is_valid) AS DOUBLE) / nullif(count(*), 0), 0) AS validity_rate
FROM flagged
