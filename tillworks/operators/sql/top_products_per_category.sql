SELECT category_id, month,
    row_number() OVER (PARTITION BY category_id, month ORDER BY sum(quantity) DESC, article)
        AS place,
    article, product_name, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue
FROM sales JOIN categories USING (category_id)
WHERE month IS NOT NULL
GROUP BY category_id, month, article, product_name
QUALIFY place <= 3
