WITH RECURSIVE
-- The orders with their dates parsed; anything but a valid yyyy-MM-dd is null.
typed_orders AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
             THEN try_cast(order_date AS DATE) END AS order_date,
        CASE WHEN regexp_full_match(delivery_date, '\d{4}-\d\d-\d\d') AND delivery_date >= '0001'
             THEN try_cast(delivery_date AS DATE) END AS delivery_date)
    FROM store_orders
),
-- The lines whose order and product exist, at today's list price.
sales AS (
    SELECT *, quantity * price::DECIMAL(38, 2) AS revenue, strftime(order_date, '%Y-%m') AS month
    FROM order_items JOIN typed_orders USING (order_id) JOIN products USING (article)
),
-- The distinct submitted changes, with the first fault that needs no look at the catalog.
screened_changes AS (
    SELECT *,
        CASE WHEN change_type NOT IN ('insert', 'update', 'delete') THEN 'unknown_type'
             WHEN article IS NULL THEN 'missing_value'
             WHEN change_type = 'delete' THEN NULL
             WHEN product_name IS NULL OR price IS NULL OR stock IS NULL THEN 'missing_value'
             WHEN price NOT BETWEEN 0 AND 10000000 OR discount NOT BETWEEN 0 AND 100
               OR stock NOT BETWEEN 0 AND 100000 OR warranty_months NOT BETWEEN 0 AND 120
             THEN 'out_of_range' END AS fault
    FROM (SELECT DISTINCT * FROM product_changes)
),
queued_changes AS (
    SELECT seq, change_type, article, row_number() OVER (PARTITION BY article ORDER BY seq) AS turn
    FROM screened_changes WHERE fault IS NULL
),
-- Each article's faultless changes, entered one by one.
replay (article, turn, seq, accepted, present) AS (
    SELECT article, 0::BIGINT, NULL::BIGINT, false,
        EXISTS (SELECT 1 FROM products p WHERE p.article = q.article)
    FROM queued_changes q WHERE turn = 1
    UNION ALL
    SELECT q.article, q.turn, q.seq, (q.change_type = 'insert') <> r.present,
        CASE WHEN q.change_type = 'insert' AND NOT r.present THEN true
             WHEN q.change_type = 'delete' AND r.present THEN false
             ELSE r.present END
    FROM replay r JOIN queued_changes q ON q.article = r.article AND q.turn = r.turn + 1
),
accepted_changes AS (
    SELECT * FROM screened_changes WHERE seq IN (SELECT seq FROM replay WHERE accepted)
),
merged_products AS (
    SELECT *, NULL::BIGINT AS last_seq FROM products ANTI JOIN accepted_changes USING (article)
    UNION ALL BY NAME
    SELECT * EXCLUDE (seq, change_type, user_name, action_time, fault), seq AS last_seq
    FROM accepted_changes
    QUALIFY seq = max(seq) OVER (PARTITION BY article) AND change_type <> 'delete'
),
-- The tracked fields, and the lines of the audit trail's details.
tracked_fields (field, label) AS (
    VALUES ('product_name', 'Название'), ('price', 'Цена'), ('discount', 'Скидка'),
           ('stock', 'Количество'), ('warranty_months', 'Гарантия')
),
detail_lines AS (
    SELECT log_id, article, action_time, unnest(string_split(details, chr(10))) AS line,
        generate_subscripts(string_split(details, chr(10)), 1)::BIGINT AS line_no
    FROM product_logs
),
logged_changes AS (
    SELECT detail_lines.*, field,
        regexp_extract(line, '(?s)^[^:]*: (.*?) → (.*)$', 1) AS old_value,
        regexp_extract(line, '(?s)^[^:]*: (.*?) → (.*)$', 2) AS new_value
    FROM detail_lines JOIN tracked_fields ON label = regexp_extract(line, '(?s)^([^:]*): .* → ', 1)
),
logged_prices AS (
    SELECT log_id, article, action_time,
        try_cast(old_value AS DECIMAL(18, 2)) AS old_price,
        try_cast(new_value AS DECIMAL(18, 2)) AS new_price
    FROM logged_changes
    WHERE article IS NOT NULL AND action_time IS NOT NULL
      AND regexp_full_match(line, 'Цена: \d{1,16}\.\d{1,2} → \d{1,16}\.\d{1,2}')
    QUALIFY line_no = min(line_no) OVER (PARTITION BY log_id)
),
-- The products with their photo name stripped of Unicode white space.
product_photos AS (
    SELECT *, regexp_replace(photo, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS file_name
    FROM products
)
