WITH yearly AS (
    SELECT user_id, year(order_date) AS year, sum(revenue) AS spent,
        CASE WHEN spent < 10000 THEN 'Эконом' WHEN spent <= 50000 THEN 'Стандарт'
             WHEN spent <= 150000 THEN 'Премиум' ELSE 'VIP' END AS segment
    FROM sales JOIN store_users USING (user_id) GROUP BY user_id, year
)
SELECT coalesce(a.segment, 'none') AS from_segment, coalesce(b.segment, 'none') AS to_segment,
    count(*) AS client_count, coalesce(sum(a.spent), 0) AS revenue_before,
    coalesce(sum(b.spent), 0) AS revenue_after
FROM (FROM yearly WHERE year = 2024) a FULL JOIN (FROM yearly WHERE year = 2025) b USING (user_id)
GROUP BY ALL
