WITH earners AS (
    SELECT article, sum(revenue) AS revenue FROM sales GROUP BY article HAVING sum(revenue) > 0
), ranked AS (
    SELECT article, row_number() OVER best_first AS position, revenue,
        sum(revenue) OVER best_first AS cumulative_revenue, sum(revenue) OVER () AS total
    FROM earners
    WINDOW best_first AS (ORDER BY revenue DESC, article)
)
SELECT * EXCLUDE (total),
    CASE WHEN cumulative_revenue - revenue < total * 0.80 THEN 'A'
         WHEN cumulative_revenue - revenue < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
