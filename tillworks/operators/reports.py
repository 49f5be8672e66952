"""The store's standard reports, each sorted for display.

Four of them are built on `order_sales`. To run several, compute it once and pass it as `sold`.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillworks.functions.columns import coalesce_zero
from tillworks.functions.dates import format_month_index, month_index
from tillworks.functions.money import (
    AMOUNT_TYPE,
    SEGMENT_BOUNDS,
    amount,
    rounded_percent,
    rounded_ratio,
    spend_segment,
)
from tillworks.functions.product_rules import LOW_STOCK_THRESHOLD
from tillworks.operators.sales import client_sales, order_sales
from tillworks.scaling.joins import (
    broadcast_if_small,
    skew_join,
    balanced_join,
    balanced_sort,
)
from tillworks.sources.store import Store

BEST_SELLERS_LIMIT = 10
RECENT_DAYS = 30
LOYAL_AFTER_ORDERS = 3


def top_products(store: Store, n: int = BEST_SELLERS_LIMIT) -> DataFrame:
    """Return the top `n` products by units ordered, breaking ties by ascending article.

    Orders are not joined, so a line counts even if its order is unknown. Distinct orders are
    counted only for the top products, to avoid shuffling every (article, order) pair.
    """
    units = store.order_items.groupBy("article").agg(F.sum("quantity").alias("units"))
    sort_keys = [desc("units"), "article"]
    best_sellers = units.join(store.products, "article").orderBy(*sort_keys).limit(n)
    order_counts = (
        skew_join(
            store.order_items,
            broadcast_if_small(best_sellers.select("article"), n),
            ["article"],
        )
        .groupBy("article")
        .agg(count_distinct("order_id").alias("order_count"))
    )
    return (
        best_sellers.join(order_counts, "article")
        .join(store.categories, "category_id", "left")
        .withColumn("revenue", amount("units"))
        .select(
            "product_name",
            "article",
            "category_name",
            "units",
            "revenue",
            "order_count",
        )
        .orderBy(*sort_keys)
        .limit(n)
    )


def revenue_by_month(store: Store, *, sold: DataFrame | None = None) -> DataFrame:
    """Return order count, revenue and cumulative revenue per month.

    `growth_pct` compares a month with the total of all earlier months, not with the previous one.
    Sales without a parseable date come first under a null month, excluded from the running total.
    """
    monthly_totals = _totals_by(store, sold, month_index("order_date").alias("month"))
    # Aggregation leaves one row per calendar month, so an unpartitioned window is safe.
    prior_window = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    dated_revenue = when(isnotnull("month"), col("revenue"))
    prior_total = col("prior")
    return (
        monthly_totals.withColumn(
            "prior", coalesce_zero(F.sum(dated_revenue).over(prior_window))
        )
        .orderBy("month")
        .select(
            format_month_index("month").alias("month"),
            "order_count",
            "revenue",
            rounded_percent(col("revenue") - prior_total, prior_total).alias(
                "growth_pct"
            ),
            (prior_total + coalesce_zero(dated_revenue)).alias("cumulative_revenue"),
        )
    )


def products_without_sales(store: Store) -> DataFrame:
    """Return products that appear on no order line, sorted by name.

    Follows SQL NOT IN semantics: any line with a null article makes the result empty, and a
    product with a null article is returned only if there are no lines at all. Spark's own NOT IN
    would broadcast the lines, so this uses an anti join with two null guards.
    """
    lines = store.order_items
    all_lines_have_article = ~lines.filter(isnull("article")).exists()
    has_article_or_no_lines = isnotnull("article") | ~lines.exists()
    return (
        store.products.filter(all_lines_have_article & has_article_or_no_lines)
        .join(lines.select("article").distinct(), "article", "left_anti")
        .join(store.categories, "category_id", "left")
        .select("article", "product_name", "category_name", "price", "stock")
        .orderBy("product_name", "article")
    )


def client_segmentation(
    store: Store,
    bounds: Sequence[int] = SEGMENT_BOUNDS,
    *,
    sold: DataFrame | None = None
) -> DataFrame:
    """Return order count, spend, average order and segment per user with sales, sorted by spend."""
    clients = (
        _client_totals(store, sold)
        .withColumn("segment", spend_segment("revenue", bounds))
        .select(
            "user_id",
            "full_name",
            "order_count",
            "revenue",
            _average_order_value(),
            "segment",
        )
    )
    return _sort_by_revenue(store, clients)


def discount_above_average(store: Store) -> DataFrame:
    """Return products whose discount exceeds their category's mean, largest excess first.

    The mean is kept as a sum and a count, so that the comparison is exact.
    """
    discounted = store.products.filter(isnotnull("discount"))
    category_totals = discounted.groupBy("category_id").agg(
        F.sum(col("discount").cast(AMOUNT_TYPE)).alias("total"),
        count("*").alias("products"),
    )
    category_lookup = broadcast_if_small(
        category_totals.join(store.categories, "category_id"), store.categories.count()
    )
    scaled_excess = col("discount").cast(AMOUNT_TYPE) * col("products") - col("total")
    return (
        skew_join(discounted, category_lookup, ["category_id"])
        .filter(scaled_excess > 0)
        .select(
            "article",
            "product_name",
            "category_name",
            "discount",
            rounded_ratio("total", "products").alias("category_avg"),
            rounded_ratio(scaled_excess, "products").alias("excess"),
        )
        .orderBy(desc("excess"), "article", "product_name")
    )


def low_stock(
    store: Store,
    threshold: int = LOW_STOCK_THRESHOLD,
    days: int = RECENT_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Return products with stock below `threshold`, with supplier and recent units, lowest first.

    The lookback period starts `days` before `as_of` (default: today in UTC) and has no upper
    bound, so future-dated orders also count as demand.
    """
    start_date = (as_of or datetime.now(UTC).date()) - timedelta(days=days)
    recent_orders = store.dated_orders(first=start_date)
    recent_units = (
        balanced_join(
            store.order_items,
            recent_orders,
            "order_id",
            "left_semi",
            by="order_item_id",
        )
        .groupBy("article")
        .agg(F.sum("quantity").alias("recent_units"))
    )
    return (
        store.products.filter(col("stock") < threshold)
        .join(recent_units, "article", "left")
        .join(store.categories, "category_id", "left")
        .join(store.suppliers, "supplier_id", "left")
        .select(
            "product_name",
            "article",
            "category_name",
            "stock",
            "supplier_name",
            coalesce_zero("recent_units").alias("recent_units"),
        )
        .orderBy("stock", "article", "product_name")
    )


def loyal_clients(
    store: Store, more_than: int = LOYAL_AFTER_ORDERS, *, sold: DataFrame | None = None
) -> DataFrame:
    """Return users whose order count exceeds `more_than`, sorted by spend.

    `units_pct` is their share of the units on all lines, including lines that are not sales.
    """
    total_units = store.order_items.agg(F.sum("quantity")).scalar()
    clients = (
        _client_totals(store, sold)
        .filter(col("order_count") > more_than)
        .withColumn("all_units", total_units)
        .select(
            "user_id",
            "full_name",
            "order_count",
            "units",
            rounded_percent("units", "all_units").alias("units_pct"),
            "revenue",
            _average_order_value(),
        )
    )
    return _sort_by_revenue(store, clients)


def order_status_stats(store: Store, *, sold: DataFrame | None = None) -> DataFrame:
    """Return order count, revenue and average order value per status, most common status first.

    `orders_pct` is the status's share of all orders, including those without a sale or a status.
    """
    total_orders = store.orders.agg(count("*")).scalar()
    return (
        _totals_by(store, sold, "status_id")
        .join(store.statuses, "status_id")
        .withColumn("all_orders", total_orders)
        .select(
            "status_id",
            "status_name",
            "order_count",
            rounded_percent("order_count", "all_orders").alias("orders_pct"),
            "revenue",
            _average_order_value(),
        )
        .orderBy(desc("order_count"), "status_name", "status_id")
    )


def orders_in_period(store: Store, start: date, end: date) -> DataFrame:
    """Return orders with a known user and status from `start` to `end` inclusive, in date order."""
    return (
        store.dated_orders(start, end)
        .join(store.statuses, "status_id")
        .join(store.users, "user_id")
        .select("order_id", "status_name", "full_name", "order_date")
        .orderBy("order_date", "order_id", "full_name")
    )


def _totals_by(
    store: Store, sold: DataFrame | None, group_key: Column | str
) -> DataFrame:
    """Aggregate order count, units and revenue. One row per order, so no distinct count is needed."""
    orders = order_sales(store) if sold is None else sold
    return orders.groupBy(group_key).agg(
        count("*").alias("order_count"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def _client_totals(store: Store, sold: DataFrame | None) -> DataFrame:
    """Return users who have a sale, with their order count, units and revenue."""
    orders = (order_sales(store) if sold is None else sold).withColumn(
        "order_count", lit(1)
    )
    return client_sales(store, orders, order_count=F.sum, units=F.sum, revenue=F.sum)


def _sort_by_revenue(store: Store, clients: DataFrame) -> DataFrame:
    return balanced_sort(
        clients, desc("revenue"), "user_id", at_most=store.users.count()
    )


def _average_order_value() -> Column:
    return rounded_ratio("revenue", "order_count").alias("avg_order")
