"""Year-end review for 2025: date-dependent jobs run with fixed dates.

Each function takes `(spark, store_dir)` and returns the same result regardless of when it runs.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans import (
    audit,
    catalog,
    clients,
    day_close,
    inventory,
    predictions,
    reports,
)

YEAR = 2025
CLOSING_DAY = date(YEAR, 12, 31)
CLOSING_RUN_TIME = datetime(YEAR + 1, 1, 1, 6)

# Changes submitted in January are merged on the morning of February 1.
JANUARY_RUN_TIME = datetime(YEAR + 1, 2, 1, 6)

# Train/test split dates: models train on earlier data and are evaluated on the rest of the year.
SECOND_HALF_START = date(YEAR, 7, 1)
LAST_QUARTER_START = date(YEAR, 10, 1)
LAST_30_DAYS_START = date(YEAR, 12, 2)

# Raw user input for a laptop search: uppercase, with leading and trailing whitespace.
SEARCH_TEXT = " НОУТ "


def low_stock(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return products with low stock at year end."""
    return reports.low_stock(spark, store_dir, as_of=CLOSING_DAY)


def orders_in_period(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return orders placed in the first quarter."""
    return reports.orders_in_period(
        spark, store_dir, date(YEAR, 1, 1), date(YEAR, 3, 31)
    )


def report_batch_export(spark: SparkSession, store_dir: str) -> DataFrame:
    """Export all standard reports as of year end."""
    return reports.report_batch_export(
        spark, store_dir, None, CLOSING_RUN_TIME, as_of=CLOSING_DAY
    )


def store_day_close(spark: SparkSession, store_dir: str) -> DataFrame:
    """Run the end-of-day close that merges January's catalog changes."""
    return day_close.store_day_close(spark, store_dir, run_time=JANUARY_RUN_TIME)


def catalog_browse(spark: SparkSession, store_dir: str) -> DataFrame:
    """Search the first manufacturer's products for laptops."""
    return catalog.catalog_browse(spark, store_dir, text=SEARCH_TEXT)


def search_products(spark: SparkSession, store_dir: str) -> DataFrame:
    """Search all products for laptops."""
    return catalog.search_products(spark, store_dir, SEARCH_TEXT)


def catalog_as_of(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the catalog snapshot as of the start of the year."""
    return audit.catalog_as_of(spark, store_dir, datetime(YEAR, 1, 1))


def stock_cover(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimate how long stock will last at December's sales rate."""
    return inventory.stock_cover(spark, store_dir, CLOSING_DAY)


def supplier_reorder_plan(spark: SparkSession, store_dir: str) -> DataFrame:
    """Build the supplier reorder plan as of year end."""
    return inventory.supplier_reorder_plan(spark, store_dir, as_of=CLOSING_DAY)


def pickup_point_daily_load(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the daily load per pickup point for the year."""
    return inventory.pickup_point_daily_load(spark, store_dir, YEAR)


def client_rfm_scores(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compute each client's recency, frequency and monetary (RFM) scores as of year end."""
    return clients.client_rfm_scores(spark, store_dir, CLOSING_DAY)


def client_segment_migration(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return year-over-year client migration between spend segments."""
    return clients.client_segment_migration(spark, store_dir, YEAR)


def demand_forecast(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return forecast demand and actual sales for the last 30 days of the year."""
    return predictions.demand_forecast(spark, store_dir, LAST_30_DAYS_START)


def product_recommendations(spark: SparkSession, store_dir: str) -> DataFrame:
    """Generate product recommendations as of mid-year."""
    return predictions.product_recommendations(spark, store_dir, SECOND_HALF_START)


def repeat_purchase_prediction(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return predicted and actual repeat purchases for the last quarter."""
    return predictions.repeat_purchase_prediction(spark, store_dir, LAST_QUARTER_START)


def order_cancellation_risk(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return cancellation risk and actual outcomes for orders placed since mid-year."""
    return predictions.order_cancellation_risk(spark, store_dir, SECOND_HALF_START)


def clearance_discount_plan(spark: SparkSession, store_dir: str) -> DataFrame:
    """Plan clearance discounts for stock remaining at year end."""
    return predictions.clearance_discount_plan(spark, store_dir, CLOSING_DAY)
