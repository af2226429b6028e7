SELECT line_id, item_pos, body, attributes, scope, resource FROM events
