WITH costs AS (
    SELECT *, revenue * if(discount BETWEEN 0 AND 100, discount, 0) * 0.01 AS cost FROM sales
), totals AS (
    SELECT category_id, sum(revenue) AS list_revenue, round(sum(cost), 2) AS discount_amount,
        round(sum(if(discount > 15, cost, 0)), 2) AS deep_discount_amount
    FROM costs GROUP BY category_id
)
SELECT *, list_revenue - discount_amount AS net_revenue FROM totals
