"""Inventory analytics: stock, demand, suppliers and prices."""

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    unix_date,
    when,
)

from tillworks.functions.columns import is_true, coalesce_zero, sum_if
from tillworks.functions.money import amount
from tillworks.functions.product_rules import (
    INSERT,
    LOW_STOCK_THRESHOLD,
    UPDATE,
    available_stock,
)
from tillworks.operators.sales import daily_article_lines, priced_lines, product_sales
from tillworks.scaling.joins import broadcast_if_small, skew_join
from tillworks.scaling.ordering import (
    SlicedWindow,
    exact_quantiles,
    last_before,
    sum_before,
)
from tillworks.sources.schema import STATUS_NEW
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Store


def stock_cover(
    store: Store, as_of: date, days: int = 30, dead_after: int = 180
) -> DataFrame:
    """Return each product's stock value and days of cover, based on sales over the last `days`.

    A product is flagged as dead stock if it had no sales in the `dead_after` days up to `as_of`.
    """
    order_date = col("order_date")
    sales = (
        store.order_items.join(store.dated_orders(last=as_of), "order_id")
        .groupBy("article")
        .agg(
            sum_if(order_date > as_of - timedelta(days=days), "quantity").alias(
                "recent_units"
            ),
            F.max(when(col("quantity") > 0, order_date)).alias("last_sale_date"),
        )
    )
    demand = coalesce_zero("recent_units")
    has_recent_sale = is_true(
        col("last_sale_date") >= as_of - timedelta(days=dead_after)
    )
    return (
        store.products.filter(isnotnull("article"))
        .join(sales, "article", "left")
        .select(
            "article",
            "stock",
            amount(available_stock()).alias("stock_value"),
            demand.alias("recent_units"),
            when(demand > 0, available_stock() * float(days) / demand).alias(
                "days_of_cover"
            ),
            "last_sale_date",
            ((col("stock") > 0) & ~has_recent_sale).alias("is_dead"),
        )
    )


def rolling_product_demand(
    store: Store, window_days: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Return daily units and rolling calendar-day totals for each day a product had sales."""
    article_window = Window.partitionBy("article").orderBy("day")

    def sum_trailing_units(days: int) -> Column:
        return (
            F.sum("units")
            .over(article_window.rangeBetween(1 - days, 0))
            .alias(f"units_{days}d")
        )

    return (
        daily_article_lines(store)
        .join(store.products.select("article"), "article")
        .withColumn("day", unix_date("order_date"))
        .select("article", "order_date", "units", *map(sum_trailing_units, window_days))
    )


def open_order_stock_allocation(store: Store, status: str = STATUS_NEW) -> DataFrame:
    """Allocate stock to open order lines in FIFO order, with undated orders last."""
    open_statuses = store.statuses.filter(col("status_name") == status)
    open_orders = store.orders.join(open_statuses, "status_id", "left_semi")
    line_columns = ["order_item_id", "order_id", "article", "quantity"]
    lines = materialize(
        store.order_items.filter(col("quantity") > 0)
        .join(open_orders, "order_id")
        .join(store.products, "article")
        .select(*line_columns, "order_date", "stock")
    )
    window = SlicedWindow(
        lines, ["article"], [isnull("order_date"), "order_date", "order_item_id"]
    )
    remaining_stock = greatest(available_stock() - col("claimed"), lit(0))
    return (
        window.scan(lines, claimed=sum_before("quantity"))
        .select(*line_columns, least("quantity", remaining_stock).alias("allocated"))
        .withColumn("shortfall", col("quantity") - col("allocated"))
    )


def supplier_reorder_plan(
    store: Store, as_of: date, days: int = 30, min_stock: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Compute reorder quantities to cover new orders, a repeat of recent demand and `min_stock`.

    Recent demand starts `days` before `as_of` and has no end date. `supplier` identifies a row's
    purchase list ('unknown' for products without a known supplier), and `list_value` is its total.
    """
    statuses = store.statuses.select(
        "status_id", (col("status_name") == STATUS_NEW).alias("is_new")
    )
    is_recent = col("order_date") >= as_of - timedelta(days=days)
    orders = store.orders.join(statuses, "status_id", "left").filter(
        is_recent | col("is_new")
    )
    demand = (
        store.order_items.join(orders, "order_id")
        .groupBy("article")
        .agg(
            sum_if(is_recent, "quantity").alias("recent_units"),
            sum_if(col("is_new") & (col("quantity") > 0), "quantity").alias(
                "reserved_units"
            ),
        )
    )
    target_stock = greatest("recent_units", lit(0)) + col("reserved_units") + min_stock
    supplier = when(isnotnull("supplier_name"), col("supplier_id").cast("string"))
    shortfalls = materialize(
        store.products.filter(isnotnull("article"))
        .join(demand, "article", "left")
        .fillna(0, ["recent_units", "reserved_units"])
        .withColumn("reorder_units", target_stock - available_stock())
        .filter(col("reorder_units") > 0)
        .join(store.suppliers, "supplier_id", "left")
        .select(
            *("article", "supplier_id", "supplier_name", "stock"),
            *("recent_units", "reserved_units", "reorder_units"),
            amount("reorder_units").alias("reorder_value"),
            supplier.otherwise("unknown").alias("supplier"),
        )
    )
    totals = shortfalls.groupBy("supplier").agg(
        F.sum("reorder_value").alias("list_value")
    )
    return skew_join(shortfalls, totals, ["supplier"], "left")


def stock_readings(changes: DataFrame) -> DataFrame:
    """Return the submitted changes that set an article's stock level, without validation."""
    sets_stock = col("change_type").isin(INSERT, UPDATE) & isnotnull("stock")
    readings = changes.filter(sets_stock & isnotnull("article"))
    return readings.select("seq", "article", "stock", "action_time")


def with_previous_stock(initial_stock: DataFrame, readings: DataFrame) -> DataFrame:
    """Deduplicate `stock_readings` and add previous_stock, starting from `initial_stock`."""
    stored = initial_stock.select("article", col("stock").alias("stored_stock"))
    previous_stock = coalesce("read_before", "stored_stock")
    return (
        SlicedWindow(readings, ["article"], ["seq"])
        .scan(readings.distinct(), read_before=last_before("stock"))
        .join(stored, "article", "left")
        .select(
            "seq",
            "article",
            previous_stock.alias("previous_stock"),
            "stock",
            "action_time",
        )
    )


def stock_drops(readings: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Filter `with_previous_stock` output to readings where stock crosses below `threshold`."""
    was_low = is_true(col("previous_stock") < threshold)
    return readings.filter((col("stock") < threshold) & ~was_low)


def supplier_scorecard(store: Store, low: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Return product, stock and sales metrics for every supplier, defaulting to 0."""
    order_counts = (
        priced_lines(store)
        .select("supplier_id", "order_id")
        .distinct()
        .join(store.orders.select("order_id"), "order_id")
        .groupBy("supplier_id")
        .agg(count("*").alias("order_count"))
    )
    product_metrics = (
        product_sales(store, how="left")
        .filter(isnotnull("article"))
        .groupBy("supplier_id")
        .agg(
            count("*").alias("product_count"),
            count_if(col("stock") < low).alias("low_stock_products"),
            count_if(isnull("units")).alias("unsold_products"),
            F.sum(amount(available_stock())).alias("stock_value"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    metrics = product_metrics.join(order_counts, "supplier_id", "left")
    measures = (
        coalesce_zero(name).alias(name)
        for name in metrics.columns
        if name != "supplier_id"
    )
    return store.suppliers.join(metrics, "supplier_id", "left").select(
        "supplier_id", "supplier_name", *measures
    )


def price_outliers(store: Store, factor: int = 10) -> DataFrame:
    """Find prices more than `factor` times above or below the category's median positive price."""
    price = col("price")
    median = col("median_price")
    products = store.products.filter(isnotnull("article"))
    medians = exact_quantiles(
        products.filter(price > 0),
        ["category_id"],
        "price",
        {"median_price": Fraction(1, 2)},
    ).join(store.categories.select("category_id"), "category_id")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        skew_join(
            products,
            broadcast_if_small(medians, store.categories.count()),
            ["category_id"],
        )
        .select(
            "article",
            "category_id",
            "price",
            "median_price",
            direction.alias("direction"),
        )
        .filter(isnotnull("direction"))
    )
