WITH repriced AS (
    SELECT *, coalesce((
        SELECT first(old_price ORDER BY action_time, log_id) FROM logged_prices c
        WHERE c.article = s.article AND action_time::DATE > order_date), price) AS price_then
    FROM sales s WHERE order_date IS NOT NULL
)
SELECT month, sum(revenue) AS current_revenue,
    sum(quantity * price_then::DECIMAL(38, 2)) AS historical_revenue,
    count(*) FILTER (price_then <> price) AS repriced_lines
FROM repriced
GROUP BY month
