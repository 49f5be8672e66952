WITH contents AS (
    SELECT order_id, list({'article': article, 'units': units} ORDER BY article) AS content
    FROM (SELECT order_id, article, sum(quantity) AS units FROM order_items GROUP BY ALL)
    GROUP BY order_id
)
SELECT order_id, min(order_id) OVER copies AS original_order_id, user_id,
    count(*) OVER copies AS group_size
FROM store_orders JOIN contents USING (order_id)
WHERE user_id IS NOT NULL
WINDOW copies AS (PARTITION BY user_id, order_date, point_id, content)
QUALIFY order_id <> original_order_id
