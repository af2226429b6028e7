SELECT line_id, item_pos, categorical_warnings AS warnings
FROM numbers
WHERE body IS NOT NULL AND (map_contains(attributes, 'decision') OR map_contains(attributes, 'success'))
