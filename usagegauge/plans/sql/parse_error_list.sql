SELECT line_id, item_pos, file_path, stage, raw FROM parse_errors
