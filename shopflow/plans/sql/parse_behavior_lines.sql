, @landing_lines, @parsed_lines
SELECT landing_id, batch_id, line_no, user_id, item_id, category_id, behavior, ts, parse_error FROM parsed
