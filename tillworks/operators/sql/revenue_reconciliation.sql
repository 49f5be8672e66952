SELECT p.article IS NOT NULL AS has_product, o.order_id IS NOT NULL AS has_order,
    order_date IS NOT NULL AS has_date, u.user_id IS NOT NULL AS has_client,
    s.status_id IS NOT NULL AS has_status, count(*) AS line_count, sum(quantity)::BIGINT AS units,
    sum(quantity * price::DECIMAL(38, 2)) AS revenue
FROM order_items
LEFT JOIN products p USING (article)
LEFT JOIN typed_orders o USING (order_id)
LEFT JOIN store_users u USING (user_id)
LEFT JOIN statuses s USING (status_id)
GROUP BY ALL
