SELECT line_id, item_pos, body, is_valid, errors, warnings FROM flagged
