WITH days AS (
    SELECT article, order_date, sum(quantity)::BIGINT AS units
    FROM sales WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT d.*, sum(e.units) FILTER (e.order_date > d.order_date - 7)::BIGINT AS units_7d,
    sum(e.units)::BIGINT AS units_30d
FROM days d
JOIN days e ON e.article = d.article AND e.order_date BETWEEN d.order_date - 29 AND d.order_date
GROUP BY ALL
