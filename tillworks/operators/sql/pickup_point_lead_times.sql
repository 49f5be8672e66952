WITH timed AS (
    SELECT *, CASE WHEN delivery_date >= order_date THEN delivery_date - order_date END AS days
    FROM typed_orders LEFT JOIN statuses USING (status_id) WHERE point_id IS NOT NULL
)
SELECT point_id, count(*) AS order_count,
    count(*) FILTER (status_name = 'Отменён') AS cancelled_orders,
    count(days) AS timed_orders, avg(days) AS mean_days,
    list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS median_days,
    list(days ORDER BY days NULLS LAST)[(9 * count(days) + 9) // 10] AS p90_days
FROM timed
GROUP BY point_id
