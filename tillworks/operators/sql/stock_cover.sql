WITH sold AS (
    SELECT article, sum(quantity) FILTER (order_date >= DATE '2025-12-02') AS units,
        max(order_date) FILTER (quantity > 0) AS last_sale_date
    FROM sales WHERE order_date <= DATE '2025-12-31' GROUP BY article
)
SELECT article, stock, greatest(stock, 0) * price::DECIMAL(38, 2) AS stock_value,
    coalesce(units, 0)::BIGINT AS recent_units,
    CASE WHEN units > 0 THEN greatest(stock, 0) * 30 / units END AS days_of_cover,
    last_sale_date,
    stock > 0 AND coalesce(DATE '2025-12-31' - last_sale_date > 180, true) AS is_dead
FROM products LEFT JOIN sold USING (article)
WHERE article IS NOT NULL
