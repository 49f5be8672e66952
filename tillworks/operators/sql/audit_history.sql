SELECT row_number() OVER (ORDER BY log_id DESC) AS position, log_id, action_time, user_name, action,
    article, product_name, details
FROM product_logs
ORDER BY position
