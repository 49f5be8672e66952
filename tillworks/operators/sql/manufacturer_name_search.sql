WITH wanted AS (
    SELECT manufacturer_id AS mentioned_id,
        lower(regexp_replace(manufacturer_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS text
    FROM manufacturers
)
SELECT article, mentioned_id, strpos(lower(product_name), text) - 1 AS match_start,
    mentioned_id IS NOT DISTINCT FROM manufacturer_id AS is_own
FROM products JOIN wanted ON contains(lower(product_name), text)
WHERE article IS NOT NULL AND text <> ''
