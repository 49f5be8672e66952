WITH numbered AS (
    SELECT *, row_number() OVER in_time AS version, lead(action_time) OVER in_time AS next_time
    FROM logged_prices
    WINDOW in_time AS (PARTITION BY article ORDER BY action_time, log_id)
)
SELECT article, version, new_price AS price, action_time AS valid_from, next_time AS valid_to
FROM numbered
UNION ALL
SELECT article, 0, old_price, NULL, action_time FROM numbered WHERE version = 1
