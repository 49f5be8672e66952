SELECT seq, article,
    coalesce(lag(c.stock) OVER (PARTITION BY article ORDER BY seq), p.stock) AS previous_stock,
    c.stock, action_time
FROM screened_changes c LEFT JOIN products p USING (article)
WHERE change_type IN ('insert', 'update') AND article IS NOT NULL AND c.stock IS NOT NULL
QUALIFY c.stock < 5 AND coalesce(previous_stock >= 5, true)
