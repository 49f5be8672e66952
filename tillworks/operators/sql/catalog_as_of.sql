WITH usable AS (
    SELECT article, field, nullif(old_value, 'None') AS was
    FROM logged_changes
    WHERE action_time >= TIMESTAMP '2025-01-01' AND (
        regexp_full_match(old_value, 'None|-?\d{1,16}')
        OR field = 'price' AND regexp_full_match(old_value, '-?\d{1,16}\.\d{1,2}'))
    QUALIFY row_number() OVER (PARTITION BY article, field ORDER BY log_id, line_no) = 1
), added_since AS (
    SELECT article FROM product_logs
    WHERE action_time >= TIMESTAMP '2025-01-01' AND action IN ('Добавление', 'Удаление')
    GROUP BY article HAVING arg_min(action, log_id) = 'Добавление'
)
SELECT p.article,
    if(a.field IS NULL, price, a.was::DECIMAL(18, 2)) AS price,
    if(b.field IS NULL, discount, b.was::BIGINT) AS discount,
    if(c.field IS NULL, stock, c.was::BIGINT) AS stock,
    if(d.field IS NULL, warranty_months, d.was::BIGINT) AS warranty_months
FROM products p ANTI JOIN added_since USING (article)
LEFT JOIN usable a ON a.article = p.article AND a.field = 'price'
LEFT JOIN usable b ON b.article = p.article AND b.field = 'discount'
LEFT JOIN usable c ON c.article = p.article AND c.field = 'stock'
LEFT JOIN usable d ON d.article = p.article AND d.field = 'warranty_months'
WHERE p.article IS NOT NULL
