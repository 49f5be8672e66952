WITH logged AS (
    SELECT * FROM logged_changes
    QUALIFY row_number() OVER (PARTITION BY article, field ORDER BY log_id DESC, line_no DESC) = 1
), cells AS (
    SELECT article,
        unnest(['product_name', 'price', 'discount', 'stock', 'warranty_months']) AS field,
        unnest([product_name, regexp_replace(price::TEXT, '0$', ''), discount::TEXT, stock::TEXT,
                warranty_months::TEXT]) AS text
    FROM products
)
SELECT article, field, new_value AS logged_value, coalesce(text, 'None') AS current_value, log_id
FROM logged JOIN cells USING (article, field)
WHERE logged_value <> current_value
