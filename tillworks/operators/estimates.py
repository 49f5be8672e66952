"""Approximate aggregations using mergeable sketches, which shuffle far less than exact ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    spark_partition_id,
    substring,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from tillworks.functions.dates import format_month_index, month_index
from tillworks.functions.money import AMOUNT_TYPE
from tillworks.operators.sales import order_sales, purchases
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Store

ALL_TIME = "all"
ORDER_VALUE_PERCENTS = (25, 50, 75, 90, 99)

# Sketch sizes. Both distinct counts have a standard error near 1%. Quantile rank error is at most
# 1 in 2,000 orders, and article count error is less than 1 in 2,000 lines.
HLL_LOG_BUCKETS = 14
THETA_LOG_ENTRIES = 13
QUANTILE_ACCURACY = 2_000
TRACKED_ARTICLES = 6_000

# Number of intermediate groups that per-task frequency sketches merge into before the final merge.
SKETCH_MERGE_GROUPS = 256


def monthly_buyer_sketches(store: Store) -> DataFrame:
    """Return the purchase count and a HyperLogLog sketch of buyers per category and month."""
    return (
        purchases(store, store.dated_orders())
        .filter(isnotnull("category_id"))
        .groupBy("category_id", month_index("order_date").alias("month"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("user_id", HLL_LOG_BUCKETS).alias("sketch"),
        )
        .withColumn("month", format_month_index("month"))
    )


def approx_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category by month, year and overall.

    `sketches` is the output of `monthly_buyer_sketches`.
    """
    periods = array("month", substring("month", 1, 4), lit(ALL_TIME))
    merged = (
        sketches.withColumn("period", explode(periods))
        .groupBy("category_id", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    # A sketch's running estimate depends on input order. A union with itself forces it to estimate
    # from its buckets alone, which makes the result deterministic for the same set of buyers.
    buyer_count = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return merged.select(
        "category_id", "period", "line_count", buyer_count.alias("buyers")
    )


def approx_category_buyer_overlap(store: Store) -> DataFrame:
    """Estimate the buyer intersection and union sizes for each pair of categories with buyers.

    Buyers are aggregated into one theta sketch per category, so pairs are generated at the
    category level rather than per client.
    """
    sketches = materialize(
        purchases(store)
        .join(store.categories, "category_id", "left_semi")
        .groupBy("category_id")
        .agg(theta_sketch_agg("user_id", THETA_LOG_ENTRIES).alias("sketch"))
        .withColumn("place", row_number().over(Window.orderBy("category_id")))
    )
    replicated_sketches = sketches.filter(col("place") > 1).withColumn(
        "place", explode(sequence(lit(1), col("place") - 1))
    )
    return (
        replicated_sketches.toDF("category_b", "buyers_b", "place")
        .join(sketches.toDF("category_a", "buyers_a", "place"), "place", "left")
        .select(
            "category_a",
            "category_b",
            _theta_count(theta_intersection("buyers_a", "buyers_b")).alias(
                "shared_buyers"
            ),
            _theta_count(theta_union("buyers_a", "buyers_b", THETA_LOG_ENTRIES)).alias(
                "either_buyers"
            ),
        )
    )


def approx_order_value_quantiles(
    store: Store, percentiles: tuple[int, ...] = ORDER_VALUE_PERCENTS
) -> DataFrame:
    """Estimate value percentiles of dated orders, per month and overall, without interpolation."""
    # The sketch stores doubles, which represent whole kopecks exactly but not fractional roubles.
    kopecks = (col("revenue") * 100).cast("double")
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        order_sales(store, store.dated_orders())
        .withColumn("month", explode(array(month_index("order_date"), lit(None))))
        .groupBy("month")
        .agg(
            count("*").alias("order_count"),
            percentile_approx(kopecks, probabilities, QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
        .select("*", posexplode("values").alias("index", "kopecks"))
        .select(
            coalesce(format_month_index("month"), lit(ALL_TIME)).alias("period"),
            lit(list(percentiles))[col("index")].cast("long").alias("percent"),
            "order_count",
            (col("kopecks").cast(AMOUNT_TYPE) / 100)
            .cast(AMOUNT_TYPE)
            .alias("order_value"),
        )
    )


def approx_frequent_articles(lines: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find articles on at least a `min_support` fraction of lines, using a fixed-size top-k sketch.

    The threshold is set 10% below `min_support` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_support
    top_k = int(1 / threshold) + 1
    max_tracked = max(TRACKED_ARTICLES, 25 * top_k)
    merged = (
        lines.filter(isnotnull("article"))
        .withColumn("merge_group", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(article, {max_tracked})").alias("sketch"),
            count("*").alias("lines"),
        )
        # Group by a constant because an ungrouped sketch merge fails on an empty partition.
        .groupBy(lit(ALL_TIME))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("lines").alias("total_lines"),
        )
    )
    return (
        merged.select(
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_lines"
        )
        .toDF("article", "estimated_lines", "total_lines")
        .filter(col("estimated_lines") >= col("total_lines") * threshold)
    )


def _theta_count(sketch: Column) -> Column:
    return theta_sketch_estimate(sketch).cast("long")
