WITH loaded AS (
    SELECT * FROM products
    UNION ALL BY NAME
    SELECT * FROM screened_changes WHERE change_type = 'insert'
), checked (table_name, unique_columns, names, texts) AS (
    SELECT 'store_roles', 1, ['role_id', 'role_name'], [role_id::TEXT, role_name] FROM store_roles
    UNION ALL SELECT 'statuses', 2, ['status_id', 'status_name'],
        [status_id::TEXT, status_name] FROM statuses
    UNION ALL SELECT 'categories', 1, ['category_id', 'category_name'],
        [category_id::TEXT, category_name] FROM categories
    UNION ALL SELECT 'manufacturers', 1, ['manufacturer_id', 'manufacturer_name'],
        [manufacturer_id::TEXT, manufacturer_name] FROM manufacturers
    UNION ALL SELECT 'suppliers', 1, ['supplier_id', 'supplier_name'],
        [supplier_id::TEXT, supplier_name] FROM suppliers
    UNION ALL SELECT 'store_users', 2, ['user_id', 'login', 'full_name'],
        [user_id::TEXT, login, full_name] FROM store_users
    UNION ALL SELECT 'products', 1, ['article', 'product_name', 'price', 'stock'],
        [article, product_name, price::TEXT, stock::TEXT] FROM loaded
    UNION ALL SELECT 'store_orders', 1, ['order_id', 'order_date'],
        [order_id, order_date] FROM store_orders
    UNION ALL SELECT 'order_items', 1, ['order_item_id', 'quantity'],
        [order_item_id::TEXT, quantity::TEXT] FROM order_items
    UNION ALL SELECT 'product_logs', 1, ['log_id'], [log_id::TEXT] FROM product_logs
), cells AS (
    SELECT table_name, texts[1] AS row_key, unnest(names) AS column_name, unnest(texts) AS value,
        generate_subscripts(names, 1) <= unique_columns AS is_unique
    FROM checked
)
SELECT table_name, row_key, column_name, if(value IS NULL, 'not_null', 'duplicate') AS rule
FROM cells
QUALIFY value IS NULL
    OR is_unique AND count(*) OVER (PARTITION BY table_name, column_name, value) > 1
