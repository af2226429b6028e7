-- Decoded events of the JSON-lines export (view log_lines), stated in DuckDB
-- SQL independently of the Spark pipeline.  Defines, in order:
--   scanned_lines  one row per non-blank line: status batch or parse_error
--   message_items  log event items whose message is present and not empty
--   parse_errors   lines and messages that are not one JSON object
--   events         decoded events with body and text maps
-- White space is Unicode white space plus the separators \x1c-\x1f.
WITH
nonblank_lines AS (
    SELECT line_id, file_path, line_no, line
    FROM log_lines
    WHERE NOT regexp_full_match(line, '[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
),
line_scan AS (
    SELECT line_id, file_path, line_no, line,
           coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', false) AS is_batch
    FROM nonblank_lines
),
scanned_lines AS (
    SELECT line_id, file_path, line_no,
           CASE WHEN is_batch THEN 'batch' ELSE 'parse_error' END AS status,
           CASE WHEN is_batch THEN json_extract_string(line, '$.logStream') END AS log_stream,
           CASE WHEN is_batch THEN
               CASE WHEN json_type(line, '$.logEvents') = 'ARRAY'
                    THEN CAST(json_array_length(line, '$.logEvents') AS INTEGER) END
           END AS n_items,
           line
    FROM line_scan
),
log_items AS (
    SELECT line_id, file_path, line_no, CAST(pos - 1 AS INTEGER) AS item_pos, items[pos] AS item
    FROM (
        SELECT line_id, file_path, line_no, items, unnest(generate_series(1, len(items))) AS pos
        FROM (
            SELECT line_id, file_path, line_no, json_extract(line, '$.logEvents[*]') AS items
            FROM scanned_lines
            WHERE status = 'batch' AND n_items > 0
        )
    )
),
message_items AS (
    SELECT line_id, file_path, line_no, item_pos,
           json_extract_string(item, '$.id') AS log_event_id,
           CASE WHEN json_type(item, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(item, '$.timestamp') AS BIGINT) END AS log_ts,
           json_type(item, '$.message') AS message_type,
           json_extract(item, '$.message') AS message,
           json_extract_string(item, '$.message') AS message_text
    FROM log_items
    WHERE json_type(item, '$.message') <> 'NULL'
      AND NOT (json_type(item, '$.message') = 'VARCHAR' AND json_extract_string(item, '$.message') = '')
),
decoded_items AS (
    SELECT *,
           CASE
               WHEN message_type = 'OBJECT' THEN message
               WHEN message_type = 'VARCHAR' THEN
                   CASE WHEN json_valid(message_text) THEN
                       CASE WHEN json_type(message_text) = 'OBJECT' THEN CAST(message_text AS JSON) END
                   END
           END AS event
    FROM message_items
),
parse_errors AS (
    SELECT line_id, CAST(NULL AS INTEGER) AS item_pos, file_path, 'line' AS stage, line AS raw
    FROM scanned_lines WHERE status = 'parse_error'
    UNION ALL
    SELECT line_id, item_pos, file_path, 'message' AS stage,
           CASE WHEN message_type = 'VARCHAR' THEN message_text ELSE CAST(message AS VARCHAR) END AS raw
    FROM decoded_items WHERE event IS NULL
),
events AS (
    SELECT line_id, file_path, item_pos, log_event_id,
           json_extract_string(event, '$.body') AS body,
           coalesce(CASE WHEN json_type(event, '$.attributes') = 'OBJECT'
                         THEN json_transform(json_extract(event, '$.attributes'), '"MAP(VARCHAR, VARCHAR)"') END,
                    CAST(MAP() AS MAP(VARCHAR, VARCHAR))) AS attributes,
           coalesce(CASE WHEN json_type(event, '$.scope') = 'OBJECT'
                         THEN json_transform(json_extract(event, '$.scope'), '"MAP(VARCHAR, VARCHAR)"') END,
                    CAST(MAP() AS MAP(VARCHAR, VARCHAR))) AS scope,
           coalesce(CASE WHEN json_type(event, '$.resource') = 'OBJECT'
                         THEN json_transform(json_extract(event, '$.resource'), '"MAP(VARCHAR, VARCHAR)"') END,
                    CAST(MAP() AS MAP(VARCHAR, VARCHAR))) AS resource
    FROM decoded_items
    WHERE event IS NOT NULL
)
