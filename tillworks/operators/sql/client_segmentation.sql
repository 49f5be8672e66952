WITH clients AS (
    SELECT user_id, full_name, count(DISTINCT order_id) AS order_count, sum(revenue) AS revenue
    FROM sales JOIN store_users USING (user_id) GROUP BY ALL
)
SELECT *,
    round(((revenue * 1000)::HUGEINT // order_count)::DECIMAL(34, 0) * 0.001, 2)::DECIMAL(38, 2)
        AS avg_order,
    CASE WHEN revenue < 10000 THEN 'Эконом' WHEN revenue <= 50000 THEN 'Стандарт'
         WHEN revenue <= 150000 THEN 'Премиум' ELSE 'VIP' END AS segment
FROM clients
ORDER BY revenue DESC, user_id
