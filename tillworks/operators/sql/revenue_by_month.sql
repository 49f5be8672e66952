WITH months AS (
    SELECT month, count(DISTINCT order_id) AS order_count, sum(revenue) AS revenue
    FROM sales GROUP BY month
), compared AS (
    SELECT *, (SELECT coalesce(sum(revenue), 0) FROM months e WHERE e.month < m.month) AS earlier
    FROM months m
)
SELECT month, order_count, revenue,
    round((((revenue - earlier) * 10000000)::HUGEINT // nullif((earlier * 100)::HUGEINT, 0))
        ::DECIMAL(34, 0) * 0.001, 2)::DECIMAL(38, 2) AS growth_pct,
    CASE WHEN month IS NULL THEN 0 ELSE earlier + revenue END AS cumulative_revenue
FROM compared
ORDER BY month NULLS FIRST
