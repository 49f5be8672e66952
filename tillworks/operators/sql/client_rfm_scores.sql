WITH clients AS (
    SELECT user_id, DATE '2025-12-31' - max(order_date) AS recency_days,
        count(DISTINCT order_id) AS order_count, sum(revenue) AS revenue
    FROM sales JOIN store_users USING (user_id)
    WHERE order_date <= DATE '2025-12-31' GROUP BY user_id
)
SELECT *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
    1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
    1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS spend_score
FROM clients
