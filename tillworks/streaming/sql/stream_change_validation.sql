WITH checked AS (
    SELECT *, change_type IN ('insert', 'update') AS sets_values, concat_ws(',',
        if(article IS NULL, 'article', NULL),
        if(NOT sets_values AND change_type <> 'delete', 'change_type', NULL),
        if(sets_values AND discount NOT BETWEEN 0 AND 100, 'discount', NULL),
        if(sets_values AND coalesce(price NOT BETWEEN 0 AND 10000000, true), 'price', NULL),
        if(sets_values AND product_name IS NULL, 'product_name', NULL),
        if(sets_values AND coalesce(stock NOT BETWEEN 0 AND 100000, true), 'stock', NULL),
        if(sets_values AND warranty_months NOT BETWEEN 0 AND 120, 'warranty_months', NULL)
    ) AS faults
    FROM screened_changes
)
SELECT seq, change_type, article, if(faults = '', 'valid', 'quarantine') AS destination, faults
FROM checked
