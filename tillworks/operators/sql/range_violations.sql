WITH checked AS (
    SELECT 'products' AS table_name, article AS row_key, * FROM products
    UNION ALL BY NAME
    SELECT 'product_changes' AS table_name, seq::TEXT AS row_key, * FROM screened_changes
), cells AS (
    SELECT table_name, row_key,
        unnest(['price', 'discount', 'stock', 'warranty_months']) AS column_name,
        unnest([price::DECIMAL(38, 2), discount, stock, warranty_months]) AS value,
        unnest([10000000, 100, 100000, 120]) AS highest
    FROM checked
)
SELECT table_name, row_key, column_name, if(value < 0, 'below_min', 'above_max') AS rule, value
FROM cells
WHERE value NOT BETWEEN 0 AND highest
