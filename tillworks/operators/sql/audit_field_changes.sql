SELECT log_id, line_no, l.article, l.line, field, old_value, new_value
FROM detail_lines l LEFT JOIN logged_changes USING (log_id, line_no)
WHERE l.line <> ''
