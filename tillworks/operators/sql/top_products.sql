SELECT product_name, article, category_name, sum(quantity)::BIGINT AS units,
    sum(quantity * price::DECIMAL(38, 2)) AS revenue, count(DISTINCT order_id) AS order_count
FROM order_items JOIN products USING (article) LEFT JOIN categories USING (category_id)
GROUP BY ALL
ORDER BY units DESC, article
LIMIT 10
