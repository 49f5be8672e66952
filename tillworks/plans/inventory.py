"""Inventory, supplier and pickup point analytics jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.product_rules import LOW_STOCK_THRESHOLD
from tillworks.operators import inventory, pickup
from tillworks.sources.exports import publish_csv_exports
from tillworks.sources.scratch import resolve_output_folder
from tillworks.sources.store import Store


def stock_cover(
    spark: SparkSession, store_dir: str, as_of: date | None = None
) -> DataFrame:
    """Estimate how long each product's stock will last, and flag dead stock."""
    return inventory.stock_cover(Store.open(spark, store_dir), as_of or date.today())


def supplier_reorder_plan(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    days: int = 30,
    min_stock: int = LOW_STOCK_THRESHOLD,
) -> DataFrame:
    """Compute reorder quantities, and export a purchase list for each supplier.

    The lists are written as `supplier=<id>` and `supplier=unknown` partitions under the path that
    `resolve_current_exports_path` returns for `output_dir`. A rerun replaces them all atomically.
    """
    store = Store.open(spark, store_dir)
    reorder_df = inventory.supplier_reorder_plan(
        store, as_of or date.today(), days, min_stock
    )
    publish_csv_exports(
        reorder_df,
        resolve_output_folder(spark, output_dir, "purchase_lists"),
        "supplier",
    )
    return reorder_df.drop("supplier")


def rolling_product_demand(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compute each product's units sold over rolling 7-day and 30-day windows."""
    return inventory.rolling_product_demand(Store.open(spark, store_dir))


def open_order_stock_allocation(spark: SparkSession, store_dir: str) -> DataFrame:
    """Allocate stock to new orders on a FIFO basis, and report shortfalls."""
    return inventory.open_order_stock_allocation(Store.open(spark, store_dir))


def supplier_scorecard(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compare suppliers by product range, stock and sales."""
    return inventory.supplier_scorecard(Store.open(spark, store_dir))


def price_outliers(spark: SparkSession, store_dir: str, factor: int = 10) -> DataFrame:
    """Find prices far enough from their category's median to be likely data entry errors."""
    return inventory.price_outliers(Store.open(spark, store_dir), factor)


def pickup_point_lead_times(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compare pickup points by order count, cancellations and delivery lead time in days."""
    return pickup.pickup_point_lead_times(Store.open(spark, store_dir))


def pickup_point_daily_load(
    spark: SparkSession, store_dir: str, year: int | None = None
) -> DataFrame:
    """Count in-transit orders per pickup point for each day of a year."""
    return pickup.pickup_point_daily_load(
        Store.open(spark, store_dir), year or date.today().year
    )


def pickup_code_clashes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Find orders whose parcels could be mixed up because of a pickup code collision."""
    return pickup.pickup_code_clashes(Store.open(spark, store_dir))
