SELECT a.order_id, point_id, receive_code, count(*) AS clash_count
FROM typed_orders a JOIN typed_orders b USING (point_id, receive_code)
WHERE a.order_id <> b.order_id
  AND a.order_date <= a.delivery_date AND b.order_date <= b.delivery_date
  AND a.order_date <= b.delivery_date AND b.order_date <= a.delivery_date
GROUP BY ALL
