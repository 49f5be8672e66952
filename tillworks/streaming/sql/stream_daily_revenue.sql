SELECT order_date, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
    sum(revenue) AS revenue
FROM sales
WHERE order_date IS NOT NULL
GROUP BY order_date
