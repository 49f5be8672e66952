SELECT article, product_name, category_name, manufacturer_name, supplier_name, price, discount,
    stock, warranty_months, coalesce(discount > 15, false) AS deep_discount,
    NOT EXISTS (SELECT 1 FROM photo_files f WHERE f.photo = file_name) AS photo_missing,
    contains(lower(product_name), 'ноут') AS is_match
FROM product_photos
JOIN (SELECT * FROM manufacturers ORDER BY manufacturer_id LIMIT 1) USING (manufacturer_id)
LEFT JOIN categories USING (category_id)
LEFT JOIN suppliers USING (supplier_id)
