"""Article co-occurrence counts, computed from (basket, article, size) rows.

Regular baskets are exploded into pairs in tasks of bounded size. Oversized baskets, such as
catch-all order numbers, are never exploded, regardless of how many there are. Instead, articles in
the same set of oversized baskets form an equivalence class, and the overlaps between classes are
added to give exact counts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bit_xor,
    call_function,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    getbit,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tillworks.scaling.joins import skew_join, required_task_count
from tillworks.scaling.ordering import SlicedWindow, count_before
from tillworks.scaling.pairs import pairs_across_linked_groups, pairs_within_groups
from tillworks.session import shuffle_partitions
from tillworks.sources.scratch import materialize

# Baskets with more articles than this are oversized. The threshold does not affect results.
OUTSIZED_ABOVE = 512

# A basket's classes are stored as bitmasks, each covering 2 ** MASK_INDEX_SHIFT consecutive ids.
MASK_INDEX_SHIFT = 5


@dataclass(frozen=True)
class ArticleClasses:
    """Equivalence classes of articles that appear in the same oversized baskets.

    `members` has columns (group, size, member); `baskets` has (group, size, basket_count, basket).
    """

    members: DataFrame
    baskets: DataFrame


def frequent_pairs(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return article pairs (low, high, shared) that co-occur in at least `min_baskets` baskets."""
    classes = group_by_oversized_baskets(items)
    shared_count = (col("ordinary") + col("outsized")).alias("shared")
    pairs = _regular_basket_pairs(items, classes).select("low", "high", shared_count)
    is_frequent = col("shared") >= min_baskets
    if classes is None:
        return pairs.filter(is_frequent)
    overlaps = class_overlaps(
        classes.baskets.filter(col("basket_count") >= min_baskets)
    )
    oversized_pairs = pairs_across_linked_groups(
        overlaps.filter(is_frequent), classes.members
    )
    combined_pairs = pairs.filter(is_frequent).unionByName(oversized_pairs)
    return combined_pairs.groupBy("low", "high").agg(F.max("shared").alias("shared"))


def neighbour_counts(items: DataFrame) -> DataFrame:
    """Count the other articles that share a basket with each article."""
    classes = group_by_oversized_baskets(items)
    counts = (
        _regular_basket_pairs(items, classes)
        .filter(col("outsized") == 0)
        .select(
            explode(array("low", "high")).alias("article"), lit(1).alias("neighbours")
        )
    )
    if classes is not None:
        symmetric_pairs = array_distinct(
            array(array("group", "other"), array("other", "group"))
        )
        class_counts = (
            class_overlaps(classes.baskets)
            .select(explode(symmetric_pairs).alias("pair"))
            .select(col("pair")[0].alias("group"), col("pair")[1].alias("other"))
            .join(
                classes.baskets.select("group", "size")
                .distinct()
                .toDF("other", "size"),
                "other",
            )
            .groupBy("group")
            .agg((F.sum("size") - 1).alias("neighbours"))
        )
        member_counts = skew_join(classes.members, class_counts, ["group"]).select(
            "member", "neighbours"
        )
        counts = counts.union(member_counts)
    return counts.groupBy("article").agg(F.sum("neighbours").alias("neighbours"))


def group_by_oversized_baskets(items: DataFrame) -> ArticleClasses | None:
    """Group articles by their set of oversized baskets, or return None if there are none.

    Each set is identified by an XOR of basket hashes, so it is never collected. Class ids are
    assigned in order of first basket, which keeps each basket's classes within a few bitmasks.
    """
    oversized_items = items.filter(col("size") > OUTSIZED_ABOVE).select(
        "article", "basket"
    )
    if oversized_items.isEmpty():
        return None
    class_key = {
        "first_basket": F.min("basket"),
        "basket_count": count("*"),
        **{
            f"digest_{seed}": bit_xor(xxhash64(lit(seed), "basket"))
            for seed in range(2)
        },
    }
    articles = materialize(
        oversized_items.groupBy("article").agg(
            *(expr.alias(name) for name, expr in class_key.items())
        )
    )
    distinct_classes = articles.groupBy(*class_key).agg(
        F.min("article").alias("example"), count("*").alias("size")
    )
    class_window = SlicedWindow(articles, [], [*class_key])
    classes = materialize(class_window.scan(distinct_classes, group=count_before()))
    members = skew_join(articles, classes, [*class_key], "left").select(
        "group", "size", "article"
    )
    baskets = classes.join(oversized_items.toDF("example", "basket"), "example")
    return ArticleClasses(
        members.toDF("group", "size", "member"),
        materialize(baskets.select("group", "size", "basket_count", "basket")),
    )


def class_overlaps(baskets: DataFrame) -> DataFrame:
    """Return (group, other, shared) once per pair of classes sharing a basket, with self-pairs.

    Each class is joined to the bitmasks of its baskets rather than to individual classes, and the
    bits are summed by position.
    """
    bit_sums = (F.sum(getbit("mask", lit(bit))) for bit in range(1 << MASK_INDEX_SHIFT))
    other_class = shiftleft("block", MASK_INDEX_SHIFT) + col("bit")
    return (
        join_classes_to_masks(baskets)
        .groupBy("group", "block")
        .agg(array(*bit_sums).alias("counts"))
        .select("group", "block", posexplode("counts").alias("bit", "shared"))
        .filter((col("shared") > 0) & (other_class >= col("group")))
        .select("group", other_class.alias("other"), "shared")
    )


def join_classes_to_masks(baskets: DataFrame) -> DataFrame:
    """Join each class to its baskets' bitmasks, from its own block onward: (group, block, mask)."""
    class_bit = call_function(
        "shiftleft", lit(1).cast("long"), col("group") % (1 << MASK_INDEX_SHIFT)
    )
    masks = baskets.groupBy(
        "basket", shiftright("group", MASK_INDEX_SHIFT).alias("block")
    ).agg(bit_or(class_bit).alias("mask"), collect_list("group").alias("groups"))
    mask_counts = masks.groupBy("basket").agg(count("*").alias("size"))
    members = skew_join(masks, mask_counts, ["basket"], "left").select(
        col("basket").alias("group"),
        "size",
        struct("block", "mask", "groups").alias("member"),
    )
    pairs = (
        pairs_within_groups(members)
        .drop("group")
        .union(members.select("member", "member"))
    )
    repartitioned = pairs.repartition(
        shuffle_partitions(baskets.sparkSession), "low", "high"
    )
    return repartitioned.select(
        explode("low.groups").alias("group"), "high.block", "high.mask"
    )


def _regular_basket_pairs(
    items: DataFrame, classes: ArticleClasses | None
) -> DataFrame:
    """Return (low, high, ordinary, outsized) for article pairs that share a regular basket.

    `ordinary` and `outsized` count the regular and oversized baskets that contain the pair.
    """
    size = col("size")
    regular_items = items.filter(size.between(2, OUTSIZED_ABOVE))
    # Size partitions by the number of output pairs, which Spark cannot estimate from the input.
    pair_count = (regular_items.agg(F.sum(size - 1)).first()[0] or 0) // 2
    suffix = F.slice("articles", col("index") + 2, F.size("articles"))
    pairs = (
        regular_items.repartition(
            required_task_count(items.sparkSession, pair_count), "basket"
        )
        .groupBy("basket")
        .agg(sort_array(collect_set("article")).alias("articles"))
        .select("articles", posexplode("articles").alias("index", "low"))
        .select("low", explode(suffix).alias("high"))
        .groupBy("low", "high")
        .agg(count("*").alias("ordinary"))
    )
    if classes is None:
        return pairs.withColumn("outsized", lit(0))

    join_keys = ["low_group", "high_group"]
    for side, join_key in zip(("low", "high"), join_keys):
        class_lookup = classes.members.select("member", "group").toDF(side, join_key)
        pairs = pairs.join(class_lookup, side, "left")
    pairs = materialize(pairs)
    class_baskets = classes.baskets.select("group", "basket")
    oversized_counts = (
        pairs.select(join_keys)
        .distinct()
        .join(class_baskets.toDF("low_group", "basket"), "low_group")
        .join(class_baskets.toDF("high_group", "basket"), ["high_group", "basket"])
        .groupBy(join_keys)
        .agg(count("*").alias("outsized"))
    )
    return skew_join(pairs, oversized_counts, join_keys, "left").fillna({"outsized": 0})
