WITH monthly AS (
    SELECT category_id, date_trunc('month', order_date)::TIMESTAMP AS opening, sum(revenue) AS sold
    FROM sales JOIN categories USING (category_id)
    WHERE order_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT category_id, unnest((
        SELECT generate_series(min(opening), max(opening), INTERVAL 1 MONTH) FROM monthly
    )) AS opening
    FROM categories
), filled AS (
    SELECT category_id, opening, coalesce(sold, 0) AS revenue
    FROM calendar LEFT JOIN monthly USING (category_id, opening)
)
SELECT f.category_id, strftime(f.opening, '%Y-%m') AS month, f.revenue,
    (f.revenue - m.revenue)::DOUBLE / nullif(m.revenue, 0)::DOUBLE AS month_growth,
    (f.revenue - y.revenue)::DOUBLE / nullif(y.revenue, 0)::DOUBLE AS year_growth
FROM filled f
LEFT JOIN filled m ON m.category_id = f.category_id AND m.opening = f.opening - INTERVAL 1 MONTH
LEFT JOIN filled y ON y.category_id = f.category_id AND y.opening = f.opening - INTERVAL 1 YEAR
