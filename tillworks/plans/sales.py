"""Jobs for materialized sales tables, revenue analytics and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.product_rules import DEEP_DISCOUNT_THRESHOLD
from tillworks.operators import (
    basket_rank,
    baskets,
    duplicates,
    estimates,
    incremental,
    revenue,
)
from tillworks.sources.scratch import resolve_output_folder
from tillworks.sources.store import Store
from tillworks.sources.tables import publish_table


def order_totals(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each order's line count, units and revenue to a table partitioned by order month."""
    totals_df = revenue.order_totals(Store.open(spark, store_dir))
    return publish_table(
        totals_df,
        resolve_output_folder(spark, output_dir, "order_totals"),
        "order_date",
    )


def sales_line_facts(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalized fact table of order lines, partitioned by order month."""
    facts_df = revenue.sales_line_facts(Store.open(spark, store_dir))
    folder = resolve_output_folder(spark, output_dir, "sales_line_facts")
    return publish_table(facts_df, folder, "order_date", wide=True)


def daily_sales_incremental_merge(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Incrementally merge unprocessed order lines into the daily sales table, and return it."""
    table = incremental.DailySales(
        spark, resolve_output_folder(spark, output_dir, "daily_sales")
    )
    table.catch_up(Store.open(spark, store_dir), increments)
    return table.read()


def revenue_reconciliation(spark: SparkSession, store_dir: str) -> DataFrame:
    """Summarize the order lines excluded from each report and their value."""
    return revenue.revenue_reconciliation(Store.open(spark, store_dir))


def sales_cube(spark: SparkSession, store_dir: str) -> DataFrame:
    """Aggregate sales by month, category and manufacturer, with all subtotals."""
    return revenue.sales_cube(Store.open(spark, store_dir))


def category_revenue_trend(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue trends per category."""
    return revenue.category_revenue_trend(Store.open(spark, store_dir))


def top_products_per_category(
    spark: SparkSession, store_dir: str, n: int = 3
) -> DataFrame:
    """Rank the best-selling products per category and month."""
    return revenue.top_products_per_category(Store.open(spark, store_dir), n)


def product_abc_classes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Classify products as A, B or C by revenue share."""
    return revenue.product_abc_classes(Store.open(spark, store_dir))


def discount_cost(
    spark: SparkSession,
    store_dir: str,
    deep_discount_threshold: int = DEEP_DISCOUNT_THRESHOLD,
) -> DataFrame:
    """Compute the cost of current discounts per category."""
    return revenue.discount_cost(Store.open(spark, store_dir), deep_discount_threshold)


def revenue_at_historical_prices(spark: SparkSession, store_dir: str) -> DataFrame:
    """Restate monthly revenue using the prices in effect at order time."""
    return revenue.revenue_at_historical_prices(Store.open(spark, store_dir))


def change_impact_on_revenue(spark: SparkSession, store_dir: str) -> DataFrame:
    """Preview the impact of pending catalog changes on reported monthly revenue."""
    return revenue.change_impact_on_revenue(Store.open(spark, store_dir))


def duplicate_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """Find duplicate orders entered under a different order number."""
    return duplicates.duplicate_orders(Store.open(spark, store_dir))


def products_bought_together(
    spark: SparkSession, store_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find frequently co-purchased product pairs for cross-selling."""
    return baskets.products_bought_together(Store.open(spark, store_dir), min_baskets)


def copurchase_rank(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rank products by their centrality in the co-purchase graph."""
    return basket_rank.copurchase_rank(Store.open(spark, store_dir))


def frequent_bundles(
    spark: SparkSession, store_dir: str, min_baskets: int = 5, one_in: int = 1000
) -> DataFrame:
    """Find frequent itemsets of any size among products ordered together."""
    return baskets.frequent_bundles(Store.open(spark, store_dir), min_baskets, one_in)


def approx_order_value_quantiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimate the median and other percentiles of order value per month."""
    return estimates.approx_order_value_quantiles(Store.open(spark, store_dir))


def approx_frequent_articles(
    spark: SparkSession, store_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Estimate the most frequent articles (heavy hitters) in the order lines."""
    return estimates.approx_frequent_articles(
        Store.open(spark, store_dir).order_items, min_share
    )
