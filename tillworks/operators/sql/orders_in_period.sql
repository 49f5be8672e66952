SELECT order_id, status_name, full_name, order_date
FROM typed_orders JOIN statuses USING (status_id) JOIN store_users USING (user_id)
WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
ORDER BY order_date, order_id NULLS FIRST, full_name
