SELECT article, product_name, category_name, price, stock
FROM products LEFT JOIN categories USING (category_id)
WHERE article NOT IN (SELECT article FROM order_items)
ORDER BY product_name, article NULLS FIRST
