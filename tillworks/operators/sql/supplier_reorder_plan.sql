WITH demand AS (
    SELECT article, p.supplier_id, supplier_name, stock, price, s.supplier_id AS known_supplier,
        (SELECT coalesce(sum(quantity), 0) FROM sales
         WHERE sales.article = p.article AND order_date >= DATE '2025-12-01')::BIGINT AS recent_units,
        (SELECT coalesce(sum(quantity), 0) FROM sales JOIN statuses USING (status_id)
         WHERE sales.article = p.article AND quantity > 0 AND status_name = 'Новый')::BIGINT AS reserved_units
    FROM products p LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
    WHERE article IS NOT NULL
),
needs AS (
    SELECT *, greatest(recent_units, 0) + reserved_units + 5 - greatest(stock, 0) AS reorder_units
    FROM demand
)
SELECT article, supplier_id, supplier_name, stock, recent_units, reserved_units, reorder_units,
    reorder_units * price::DECIMAL(38, 2) AS reorder_value,
    sum(reorder_units * price::DECIMAL(38, 2)) OVER (PARTITION BY known_supplier) AS list_value
FROM needs WHERE reorder_units > 0
