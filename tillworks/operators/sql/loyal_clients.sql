WITH clients AS (
    SELECT user_id, full_name, count(DISTINCT order_id) AS order_count, sum(quantity) AS units,
        sum(revenue) AS revenue
    FROM sales JOIN store_users USING (user_id) GROUP BY ALL
)
SELECT user_id, full_name, order_count, units::BIGINT AS units,
    round((units * 100000 // (SELECT nullif(sum(quantity), 0) FROM order_items))
        ::DECIMAL(34, 0) * 0.001, 2)::DECIMAL(38, 2) AS units_pct,
    revenue,
    round(((revenue * 1000)::HUGEINT // order_count)::DECIMAL(34, 0) * 0.001, 2)::DECIMAL(38, 2)
        AS avg_order
FROM clients
WHERE order_count > 3
ORDER BY revenue DESC, user_id
