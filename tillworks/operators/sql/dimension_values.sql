SELECT 'category' AS dimension, category_id AS id, category_name AS name FROM categories
UNION ALL SELECT 'manufacturer', * FROM manufacturers
UNION ALL SELECT 'supplier', * FROM suppliers
