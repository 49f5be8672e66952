WITH queue AS (
    SELECT *, greatest(stock, 0) AS available,
        sum(quantity) OVER (PARTITION BY article ORDER BY order_date NULLS LAST, order_item_id)
            AS asked
    FROM sales JOIN statuses USING (status_id)
    WHERE status_name = 'Новый' AND quantity > 0
)
SELECT order_item_id, order_id, article, quantity,
    (least(asked, available) - least(asked - quantity, available))::BIGINT AS allocated,
    quantity - allocated AS shortfall
FROM queue
