WITH typed_dates AS (
    SELECT *, regexp_replace(order_date, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS typed
    FROM store_orders
),
dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(typed, '\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?|\d\d?\.\d\d?\.\d{4}')
              AND NOT contains(typed, '0000')
             THEN strftime(try_strptime(typed, ['%Y-%m-%d', '%Y/%m/%d', '%d.%m.%Y']), '%Y-%m-%d')
        END AS mended
    FROM typed_dates
),
spellings AS (
    SELECT article, lower(regexp_replace(article, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS spelling
    FROM (SELECT article FROM products UNION SELECT article FROM order_items)
),
meanings AS (
    SELECT own.article,
        CASE WHEN bool_or(own.article = p.article) THEN own.article
             WHEN count(*) = 1 THEN min(p.article) END AS mended
    FROM spellings own JOIN spellings alike USING (spelling) JOIN products p ON p.article = alike.article
    GROUP BY own.article
),
lines AS (SELECT * FROM order_items LEFT JOIN meanings USING (article)),
contents AS (
    SELECT order_id, list({'article': item, 'units': units} ORDER BY item) AS content
    FROM (SELECT order_id, coalesce(mended, article) AS item, sum(quantity) AS units FROM lines GROUP BY ALL)
    GROUP BY order_id
),
doubles AS (
    SELECT order_id FROM dated JOIN contents USING (order_id) WHERE user_id IS NOT NULL
    QUALIFY order_id > min(order_id) OVER (
        PARTITION BY user_id, coalesce(mended, order_date), point_id, content)
),
judged_orders AS (
    SELECT *, CASE WHEN order_id IS NULL THEN 'null_key' WHEN mended IS NULL THEN 'bad_date'
                   WHEN order_id IN (FROM doubles) THEN 'duplicate' END AS reason
    FROM dated
),
judged (table_name, row_key, reason, old_value, mended) AS (
    SELECT 'store_orders', order_id, reason, order_date, mended FROM judged_orders
    UNION ALL
    SELECT 'order_items', order_item_id::VARCHAR,
        CASE WHEN o.order_id IS NULL THEN 'unknown_order' WHEN reason IS NOT NULL THEN 'quarantined_order'
             WHEN l.mended IS NULL THEN 'unknown_article' END,
        article, l.mended
    FROM lines l LEFT JOIN judged_orders o ON o.order_id = l.order_id
)
SELECT table_name, row_key, coalesce(reason, 'repaired') AS outcome, old_value,
    CASE WHEN reason IS NULL THEN mended END AS new_value
FROM judged WHERE reason IS NOT NULL OR mended <> old_value
