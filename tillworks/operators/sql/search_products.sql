WITH found AS (SELECT *, nullif(strpos(lower(product_name), 'ноут'), 0) - 1 AS hit FROM products)
SELECT article, product_name, hit IS NOT NULL AS is_match, hit AS match_start, hit + 4 AS match_end,
    coalesce(
        product_name[:hit] || '<span style=''background-color: #ff9d00; color: black;''>'
            || product_name[hit + 1:hit + 4] || '</span>' || product_name[hit + 5:],
        product_name) AS marked_name
FROM found
