SELECT order_item_id, order_id, article, quantity, order_date, point_id, user_id, full_name,
    status_name, product_name, category_name, manufacturer_name, price,
    quantity * price::DECIMAL(38, 2) AS revenue
FROM order_items
LEFT JOIN typed_orders USING (order_id)
LEFT JOIN store_users USING (user_id)
LEFT JOIN statuses USING (status_id)
LEFT JOIN products USING (article)
LEFT JOIN categories USING (category_id)
LEFT JOIN manufacturers USING (manufacturer_id)
