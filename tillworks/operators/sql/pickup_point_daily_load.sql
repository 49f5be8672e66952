SELECT point_id, day, count(*) AS orders_under_way,
    count(*) FILTER (order_date = day) AS orders_placed,
    count(*) FILTER (delivery_date = day) AS orders_due
FROM typed_orders
JOIN (SELECT DATE '2025-01-01' + range::INT AS day FROM range(365))
    ON day BETWEEN order_date AND delivery_date
WHERE point_id IS NOT NULL
GROUP BY ALL
