SELECT line_id, file_name, outcome AS reason, resource_id,
    CASE WHEN outcome = 'duplicate' THEN first_good_line_id END AS kept_line_id, line
FROM classed_lines WHERE is_rejected
