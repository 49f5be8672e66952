WITH totals AS (
    SELECT status_id, status_name, count(DISTINCT order_id) AS order_count, sum(revenue) AS revenue
    FROM sales JOIN statuses USING (status_id) GROUP BY ALL
)
SELECT status_id, status_name, order_count,
    round((order_count * 100000 // (SELECT count(*) FROM store_orders))
        ::DECIMAL(34, 0) * 0.001, 2)::DECIMAL(38, 2) AS orders_pct,
    revenue,
    round(((revenue * 1000)::HUGEINT // order_count)::DECIMAL(34, 0) * 0.001, 2)::DECIMAL(38, 2)
        AS avg_order
FROM totals
ORDER BY order_count DESC, status_name, status_id
