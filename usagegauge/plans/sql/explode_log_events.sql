SELECT line_id, item_pos, log_event_id, log_ts, message_type = 'OBJECT' AS inline FROM message_items
