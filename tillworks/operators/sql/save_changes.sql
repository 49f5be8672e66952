SELECT * FROM (VALUES
    ('products', (SELECT count(*) FROM products), (SELECT count(*) FROM merged_products)),
    ('product_logs', (SELECT count(*) FROM product_logs),
        (SELECT count(*) FROM product_logs) + (SELECT count(*) FROM accepted_changes)),
    ('rejected_changes', 0,
        (SELECT count(*) FROM screened_changes) - (SELECT count(*) FROM accepted_changes))
) AS receipt (table_name, rows_before, rows_after)
