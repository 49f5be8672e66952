WITH days AS (
    SELECT article, order_date, sum(quantity) AS units
    FROM order_items JOIN typed_orders USING (order_id) GROUP BY ALL
), observed AS (
    SELECT log_id, category_id, (new_price * 100)::DOUBLE / (old_price * 100)::DOUBLE AS ratio,
        sum(units) FILTER (action_time::DATE - order_date BETWEEN 1 AND 28) AS earlier,
        sum(units) FILTER (order_date - action_time::DATE BETWEEN 1 AND 28) AS later
    FROM logged_prices JOIN products USING (article) JOIN days USING (article)
    WHERE old_price > 0 AND new_price > 0 AND category_id IS NOT NULL
    GROUP BY ALL
)
SELECT category_id, count(*) AS change_count,
    CASE WHEN count(DISTINCT ratio) > 1 THEN regr_slope(ln(later / earlier), ln(ratio)) END
        AS elasticity
FROM observed
WHERE earlier > 0 AND later > 0
GROUP BY category_id
