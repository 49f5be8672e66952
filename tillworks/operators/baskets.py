"""Market basket analysis.

A basket is the set of catalog articles with a positive quantity under one order number.
Baskets of all sizes are included.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
)

from tillworks.functions.frames import union_all
from tillworks.operators.basket_links import frequent_pairs
from tillworks.scaling.joins import (
    broadcast_if_small,
    hot_keys,
    skew_join,
    balanced_join,
    required_task_count,
)
from tillworks.sources.scratch import materialize, drop_scratch_tables
from tillworks.sources.store import Store


def basket_items(store: Store, article_index: DataFrame | None = None) -> DataFrame:
    """Return one row per basket and article, with the basket size.

    Order line ids serve as compact basket keys. If `article_index` (article, number) is given,
    each article is replaced by its index.
    """
    lines = store.order_items.filter((col("quantity") > 0) & isnotnull("order_id"))
    if article_index is None:
        matched_lines = balanced_join(
            lines, store.products, "article", "left_semi", by="order_id"
        )
    else:
        matched_lines = balanced_join(lines, article_index, "article", by="order_id")
        matched_lines = matched_lines.withColumn("article", col("number"))

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy("order_id", "article").agg(
            F.min("order_item_id").alias("item")
        )

    # A regular order is processed in one task after one shuffle. Hot keys stay distributed.
    is_hot_key = col("order_id").isin(list(hot_keys(lines, "order_id")))
    partition_count = required_task_count(store.spark, store.order_items.count())
    aggregates = {"basket": F.min("item"), "size": count("*")}
    regular_items = deduplicate(
        matched_lines.filter(~is_hot_key).repartition(partition_count, "order_id")
    ).withColumns(
        {
            name: expr.over(Window.partitionBy("order_id"))
            for name, expr in aggregates.items()
        }
    )
    hot_items = deduplicate(matched_lines.filter(is_hot_key))
    hot_baskets = hot_items.groupBy("order_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    items = regular_items.unionByName(
        hot_items.join(broadcast(hot_baskets), "order_id")
    )
    return materialize(items.select("article", "basket", "size"))


def products_bought_together(store: Store, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that share at least `min_baskets` baskets, with confidence and lift."""
    items = basket_items(store)
    frequent_articles = materialize(
        _article_counts(items).filter(col("baskets") >= min_baskets)
    )
    frequent_items = balanced_join(
        items, frequent_articles, "article", "left_semi", by="basket"
    )
    pairs = frequent_pairs(materialize(frequent_items), min_baskets)
    shared_count = col("shared")
    return (
        pairs.join(frequent_articles.toDF("low", "baskets_a"), "low")
        .join(frequent_articles.toDF("high", "baskets_b"), "high")
        .select(
            col("low").alias("article_a"),
            col("high").alias("article_b"),
            shared_count.alias("pair_baskets"),
            "baskets_a",
            "baskets_b",
            (shared_count / col("baskets_a")).alias("confidence_ab"),
            (shared_count / col("baskets_b")).alias("confidence_ba"),
        )
        .withColumn(
            "lift",
            col("confidence_ab") * _basket_count(items).scalar() / col("baskets_b"),
        )
    )


def frequent_bundles(
    store: Store, min_baskets: int = 5, support_denominator: int = 1000
) -> DataFrame:
    """Find all frequent itemsets (bundles) of two or more products.

    A bundle is frequent if it appears in at least `min_baskets` baskets and in at least
    1 / `support_denominator` of all baskets.

    Bundles are extended one article at a time, in article order. Each row pairs a frequent bundle
    with the suffix (`rest`) of a basket containing it, pruned to the articles that can still extend
    the bundle. Rows contain only frequent articles, of which there are at most
    `support_denominator` times the average basket size, so rows stay small even for large baskets.
    """
    items = basket_items(store)
    min_support = max(
        min_baskets, -(-_basket_count(items).first()[0] // support_denominator)
    )
    frequent_articles = _article_counts(items).filter(col("baskets") >= min_support)
    frequent_articles = broadcast_if_small(
        frequent_articles, items.count() // max(min_support, 1)
    )
    baskets = (
        skew_join(
            items.filter(col("size") > 1), frequent_articles, ["article"], "left_semi"
        )
        .groupBy("basket")
        .agg(sort_array(collect_list("article")).alias("rest"))
    )
    empty_bundle = array().cast("array<string>").alias("articles")
    candidates = _extend_bundles(
        baskets.select(empty_bundle, "rest", lit(1).alias("copies"))
    )

    level_results = []
    while True:
        extensions = materialize(
            candidates.select("articles", explode("rest").alias("next"), "copies")
            .groupBy("articles", "next")
            .agg(F.sum("copies").alias("basket_count"))
            .filter(col("basket_count") >= min_support)
        )
        level_results.append(extensions)
        extensions_by_bundle = extensions.groupBy("articles").agg(
            collect_list("next").alias("viable")
        )
        pruned = skew_join(
            candidates, extensions_by_bundle.filter(size("viable") > 1), ["articles"]
        ).withColumn("rest", sort_array(array_intersect("rest", "viable")))
        candidates, prev_candidates = _extend_bundles(pruned), candidates
        drop_scratch_tables(prev_candidates)
        if candidates.isEmpty():
            break

    articles = array_append("articles", col("next"))
    return union_all(level_results).select(
        articles.alias("articles"),
        size(articles).cast("long").alias("bundle_size"),
        "basket_count",
    )


def _extend_bundles(candidates: DataFrame) -> DataFrame:
    """Extend each bundle with each article in `rest` and merge duplicate rows, summing `copies`."""
    suffix = F.slice("rest", col("index") + 2, size("rest"))
    return materialize(
        candidates.select("*", posexplode("rest").alias("index", "next"))
        .filter(col("index") + 1 < size("rest"))
        .groupBy(
            array_append("articles", col("next")).alias("articles"),
            suffix.alias("rest"),
        )
        .agg(F.sum("copies").alias("copies"))
    )


def _article_counts(items: DataFrame) -> DataFrame:
    return items.groupBy("article").agg(count("*").alias("baskets"))


def _basket_count(items: DataFrame) -> DataFrame:
    return items.agg(count_distinct("basket"))
