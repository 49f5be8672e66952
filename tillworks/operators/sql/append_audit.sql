WITH states AS (
    SELECT *, list_transform(
        [product_name, regexp_replace(price::TEXT, '0$', ''), discount::TEXT, stock::TEXT,
         warranty_months::TEXT],
        lambda text: coalesce(text, 'None')) AS texts
    FROM (SELECT * FROM accepted_changes UNION ALL BY NAME SELECT * FROM products)
), steps AS (
    SELECT *, lag(texts) OVER (PARTITION BY article ORDER BY seq NULLS FIRST) AS earlier FROM states
)
SELECT
    (SELECT coalesce(max(log_id), 0) FROM product_logs) + row_number() OVER (ORDER BY seq)
        AS log_id,
    CASE change_type WHEN 'insert' THEN 'Добавление' WHEN 'update' THEN 'Изменение'
         ELSE 'Удаление' END AS action,
    article,
    if(change_type = 'delete', earlier[1], product_name) AS product_name,
    user_name,
    array_to_string(list_transform(
        ['Название', 'Цена', 'Скидка', 'Количество', 'Гарантия'],
        lambda label, i: if(change_type = 'update' AND earlier[i] <> texts[i],
                            label || ': ' || earlier[i] || ' → ' || texts[i] || chr(10), '')),
        '') AS details,
    date_trunc('second', action_time) AS action_time
FROM steps
WHERE seq IS NOT NULL
