SELECT line_id, item_pos, numeric_errors AS errors, numeric_warnings AS warnings
FROM numbers WHERE body IS NOT NULL
