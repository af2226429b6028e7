-- Decoded events of the event bus (view bus_messages), in DuckDB SQL.  Each
-- payload that is not NULL or empty is one event; a payload that is not one
-- JSON object is a parse error.  record_id takes the place of the line id,
-- so ties between equally timed events go to the smaller record_id.
WITH
bus_payloads AS (
    SELECT record_id, payload
    FROM bus_messages
    WHERE payload IS NOT NULL AND payload <> ''
),
decoded_items AS (
    SELECT record_id, payload,
           CASE WHEN json_valid(payload) THEN
               CASE WHEN json_type(payload) = 'OBJECT' THEN CAST(payload AS JSON) END
           END AS event
    FROM bus_payloads
),
events AS (
    SELECT record_id AS line_id, CAST(NULL AS VARCHAR) AS file_path, CAST(0 AS INTEGER) AS item_pos,
           CAST(NULL AS VARCHAR) AS log_event_id,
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
