SELECT row_number() OVER (ORDER BY sum(quantity) DESC, article) AS place, article, product_name,
    sum(quantity)::BIGINT AS units, sum(quantity * price::DECIMAL(38, 2)) AS revenue,
    count(DISTINCT order_id) AS order_count
FROM order_items JOIN products USING (article)
GROUP BY article, product_name
QUALIFY place <= 10
