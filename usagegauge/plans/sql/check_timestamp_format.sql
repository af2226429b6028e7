SELECT line_id, item_pos, ts_text AS raw, NOT ts_strict AS warning
FROM numbers WHERE body IS NOT NULL AND ts_text IS NOT NULL AND ts_text <> ''
