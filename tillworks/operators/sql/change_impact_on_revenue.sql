SELECT strftime(order_date, '%Y-%m') AS month,
    coalesce(sum(quantity * a.price::DECIMAL(38, 2)), 0) AS revenue_before,
    coalesce(sum(quantity * b.price::DECIMAL(38, 2)), 0) AS revenue_after,
    revenue_after - revenue_before AS difference
FROM order_items
JOIN typed_orders USING (order_id)
LEFT JOIN products a USING (article)
LEFT JOIN merged_products b USING (article)
WHERE order_date IS NOT NULL
GROUP BY month
