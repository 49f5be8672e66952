WITH clients AS (
    SELECT user_id, count(DISTINCT order_id) AS order_count, sum(revenue) AS revenue
    FROM sales JOIN store_users USING (user_id) GROUP BY user_id
)
SELECT *,
    CASE WHEN revenue < 10000 THEN 'Эконом' WHEN revenue <= 50000 THEN 'Стандарт'
         WHEN revenue <= 150000 THEN 'Премиум' ELSE 'VIP' END AS segment
FROM clients
