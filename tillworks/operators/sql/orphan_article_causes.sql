WITH orphans AS (
    SELECT article, count(*) AS line_count, sum(quantity)::BIGINT AS units
    FROM order_items ANTI JOIN products USING (article)
    WHERE article IS NOT NULL GROUP BY article
), deletions AS (
    SELECT article, log_id AS deletion_log_id, product_name AS deleted_name
    FROM product_logs WHERE action = 'Удаление'
    QUALIFY log_id = max(log_id) OVER (PARTITION BY article)
), explained AS (
    SELECT *, (
        SELECT min(p.article) FROM products p
        WHERE lower(regexp_replace(p.article, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            = lower(regexp_replace(o.article, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
    ) AS suggested_article
    FROM orphans o LEFT JOIN deletions USING (article)
)
SELECT article,
    CASE WHEN deletion_log_id IS NOT NULL THEN 'deleted'
         WHEN suggested_article IS NOT NULL THEN 'mistyped' ELSE 'unknown' END AS cause,
    * EXCLUDE (article)
FROM explained
