WITH proposed AS (
    SELECT * FROM screened_changes WHERE change_type = 'update'
    QUALIFY seq = max(seq) OVER (PARTITION BY article)
), compared AS (
    SELECT article, unnest(['Название', 'Цена', 'Скидка', 'Количество', 'Гарантия']) AS field,
        unnest([a.product_name, regexp_replace(a.price::TEXT, '0$', ''), a.discount::TEXT,
                a.stock::TEXT, a.warranty_months::TEXT]) AS was,
        unnest([b.product_name, regexp_replace(b.price::TEXT, '0$', ''), b.discount::TEXT,
                b.stock::TEXT, b.warranty_months::TEXT]) AS becomes
    FROM products a JOIN proposed b USING (article)
)
SELECT article, field, coalesce(was, 'None') AS old_value, coalesce(becomes, 'None') AS new_value,
    field || ': ' || old_value || ' → ' || new_value AS line
FROM compared
WHERE was IS DISTINCT FROM becomes
