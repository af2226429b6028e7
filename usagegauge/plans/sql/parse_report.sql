SELECT CAST((SELECT count(*) FROM scanned_lines WHERE status = 'batch') AS BIGINT) AS batches_parsed,
       CAST((SELECT count(*) FROM events) AS BIGINT) AS events_parsed,
       CAST((SELECT count(*) FROM parse_errors) AS BIGINT) AS parse_errors
