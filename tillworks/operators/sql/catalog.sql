SELECT article, product_name, category_name, manufacturer_name, supplier_name, price, discount,
    stock, description, photo, warranty_months
FROM products
LEFT JOIN categories USING (category_id)
LEFT JOIN manufacturers USING (manufacturer_id)
LEFT JOIN suppliers USING (supplier_id)
