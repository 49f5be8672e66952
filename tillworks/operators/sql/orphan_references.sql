WITH unmatched (table_name, row_key, column_name, value) AS (
    SELECT 'store_users', user_id::TEXT, 'role_id', role_id::TEXT
    FROM store_users ANTI JOIN store_roles USING (role_id)
    UNION ALL SELECT 'products', article, 'category_id', category_id::TEXT
    FROM products ANTI JOIN categories USING (category_id)
    UNION ALL SELECT 'products', article, 'manufacturer_id', manufacturer_id::TEXT
    FROM products ANTI JOIN manufacturers USING (manufacturer_id)
    UNION ALL SELECT 'products', article, 'supplier_id', supplier_id::TEXT
    FROM products ANTI JOIN suppliers USING (supplier_id)
    UNION ALL SELECT 'store_orders', order_id, 'user_id', user_id::TEXT
    FROM store_orders ANTI JOIN store_users USING (user_id)
    UNION ALL SELECT 'store_orders', order_id, 'status_id', status_id::TEXT
    FROM store_orders ANTI JOIN statuses USING (status_id)
    UNION ALL SELECT 'order_items', order_item_id::TEXT, 'order_id', order_id
    FROM order_items ANTI JOIN store_orders USING (order_id)
    UNION ALL SELECT 'order_items', order_item_id::TEXT, 'article', article
    FROM order_items ANTI JOIN products USING (article)
)
SELECT table_name, row_key, column_name, 'foreign_key' AS rule, value
FROM unmatched
WHERE value IS NOT NULL
