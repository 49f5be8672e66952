SELECT * FROM products p
WHERE NOT EXISTS (
    SELECT 1 FROM product_changes c WHERE change_type = 'delete' AND c.article = p.article)
