WITH counted AS (
    SELECT * FROM products JOIN categories USING (category_id) WHERE article IS NOT NULL
), medians AS (
    SELECT category_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM counted WHERE price > 0 GROUP BY category_id
)
SELECT article, category_id, price, median_price,
    if(price > median_price, 'high', 'low') AS direction
FROM counted JOIN medians USING (category_id)
WHERE price > median_price::DECIMAL(38, 2) * 10 OR price::DECIMAL(38, 2) * 10 < median_price
