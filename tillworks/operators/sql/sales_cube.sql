SELECT grouping(month) = 1 AS all_months, grouping(category_id) = 1 AS all_categories,
    grouping(manufacturer_id) = 1 AS all_manufacturers, month, category_id, manufacturer_id,
    sum(quantity)::BIGINT AS units, sum(revenue) AS revenue, count(DISTINCT order_id) AS order_count
FROM sales
GROUP BY CUBE (month, category_id, manufacturer_id)
HAVING count(*) > 0
