SELECT seq, change_type, article,
    (SELECT coalesce(max(log_id), 0) FROM product_logs) + row_number() OVER (ORDER BY seq) AS log_id
FROM accepted_changes
