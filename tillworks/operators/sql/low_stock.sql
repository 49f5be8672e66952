SELECT product_name, article, category_name, stock, supplier_name,
    (SELECT coalesce(sum(quantity), 0) FROM sales s
     WHERE s.article = p.article AND order_date >= DATE '2025-12-01')::BIGINT AS recent_units
FROM products p LEFT JOIN categories USING (category_id) LEFT JOIN suppliers USING (supplier_id)
WHERE stock < 5
ORDER BY stock, article NULLS FIRST, product_name
