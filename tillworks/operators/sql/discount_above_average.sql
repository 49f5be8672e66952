WITH compared AS (
    SELECT *, sum(discount) OVER peers AS total, count(discount) OVER peers AS n
    FROM products JOIN categories USING (category_id)
    WINDOW peers AS (PARTITION BY category_id)
)
SELECT article, product_name, category_name, discount,
    round((total * 1000 // n)::DECIMAL(34, 0) * 0.001, 2)::DECIMAL(38, 2) AS category_avg,
    round(((discount * n - total) * 1000 // n)::DECIMAL(34, 0) * 0.001, 2)::DECIMAL(38, 2) AS excess
FROM compared
WHERE discount * n > total
ORDER BY excess DESC, article NULLS FIRST, product_name
