SELECT line_id, item_pos,
       CASE WHEN body IS NULL THEN ['missing_body'] ELSE missing_errors END AS errors
FROM numbers
