SELECT article, product_name, category_name, manufacturer_name, supplier_name, price, discount,
    stock, description, photo, warranty_months
FROM products
JOIN (SELECT * FROM manufacturers ORDER BY manufacturer_id LIMIT 1) USING (manufacturer_id)
LEFT JOIN categories USING (category_id)
LEFT JOIN suppliers USING (supplier_id)
