WITH ranges AS (
    SELECT supplier_id, supplier_name, count(article) AS product_count,
        count(article) FILTER (stock < 5) AS low_stock_products,
        count(article) FILTER (article NOT IN (SELECT article FROM sales)) AS unsold_products,
        coalesce(sum(greatest(stock, 0) * price::DECIMAL(38, 2)) FILTER (article IS NOT NULL), 0)
            AS stock_value
    FROM suppliers LEFT JOIN products USING (supplier_id)
    GROUP BY supplier_id, supplier_name
)
SELECT ranges.*, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(revenue), 0) AS revenue,
    count(DISTINCT order_id) AS order_count
FROM ranges LEFT JOIN sales USING (supplier_id)
GROUP BY ALL
