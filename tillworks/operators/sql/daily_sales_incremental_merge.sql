SELECT order_date, article, count(*) AS line_count, sum(quantity)::BIGINT AS units,
    sum(revenue) AS revenue
FROM sales
WHERE order_date IS NOT NULL
GROUP BY ALL
