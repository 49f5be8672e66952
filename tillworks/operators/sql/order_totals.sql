SELECT order_id, order_date, user_id, status_id, count(order_item_id) AS line_count,
    count(price) AS sale_lines,
    coalesce(sum(quantity) FILTER (price IS NOT NULL), 0)::BIGINT AS units,
    coalesce(sum(quantity * price::DECIMAL(38, 2)), 0) AS revenue
FROM typed_orders LEFT JOIN order_items USING (order_id) LEFT JOIN products USING (article)
WHERE order_id IS NOT NULL
GROUP BY ALL
