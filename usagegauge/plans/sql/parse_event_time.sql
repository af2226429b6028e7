SELECT line_id, item_pos, ts_text AS raw, event_time
FROM numbers WHERE map_contains(attributes, 'event.timestamp')
