WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY article) AS baskets
    FROM (SELECT DISTINCT order_id, article FROM order_items JOIN products USING (article)
          WHERE quantity > 0 AND order_id IS NOT NULL)
), pairs AS (
    SELECT a.article AS article_a, b.article AS article_b, count(*) AS pair_baskets,
        a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.article < b.article
    GROUP BY ALL
)
SELECT *, pair_baskets / baskets_a AS confidence_ab, pair_baskets / baskets_b AS confidence_ba,
    pair_baskets * (SELECT count(DISTINCT order_id) FROM items) / (baskets_a * baskets_b) AS lift
FROM pairs
WHERE pair_baskets >= 3
