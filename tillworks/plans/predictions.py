"""Forecasting, scoring and recommendation jobs using models trained on the store's history."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import (
    cancellation,
    categories,
    clusters,
    demand,
    pricing,
    recommendations,
    retention,
)
from tillworks.sources.store import Store


def demand_forecast(
    spark: SparkSession,
    store_dir: str,
    start: date | None = None,
    days: int = 30,
    max_daily_volume_ratio: float = demand.MAX_DAILY_VOLUME_RATIO,
) -> DataFrame:
    """Forecast unit demand per product for replenishment planning."""
    store = Store.open(spark, store_dir)
    return demand.demand_forecast(
        store, start or date.today(), days, max_daily_volume_ratio
    )


def product_recommendations(
    spark: SparkSession, store_dir: str, cutoff_date: date | None = None, n: int = 10
) -> DataFrame:
    """Recommend products that each client has not yet purchased."""
    store = Store.open(spark, store_dir)
    return recommendations.product_recommendations(
        store, cutoff_date or date.today(), n
    )


def repeat_purchase_prediction(
    spark: SparkSession, store_dir: str, start: date | None = None, days: int = 90
) -> DataFrame:
    """Predict which clients will order again within `days` days, to identify churn risk."""
    store = Store.open(spark, store_dir)
    return retention.repeat_purchase_prediction(store, start or date.today(), days)


def order_cancellation_risk(
    spark: SparkSession,
    store_dir: str,
    start: date | None = None,
    long_wait_days: int = cancellation.LONG_WAIT_DAYS,
) -> DataFrame:
    """Score the cancellation risk of recent orders, by default those from the last 30 days."""
    start = start or date.today() - timedelta(days=30)
    return cancellation.order_cancellation_risk(
        Store.open(spark, store_dir), start, long_wait_days
    )


def category_prediction(spark: SparkSession, store_dir: str) -> DataFrame:
    """Predict each product's category to fill missing values and find miscategorized products."""
    return categories.category_prediction(Store.open(spark, store_dir))


def client_clusters(spark: SparkSession, store_dir: str, k: int = 8) -> DataFrame:
    """Cluster clients by the categories they purchase from."""
    return clusters.client_clusters(Store.open(spark, store_dir), k)


def price_elasticity(spark: SparkSession, store_dir: str, days: int = 28) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return pricing.price_elasticity(Store.open(spark, store_dir), days)


def clearance_discount_plan(
    spark: SparkSession,
    store_dir: str,
    as_of: date | None = None,
    horizon_days: int = 365,
    slow_days: int = 365,
    holding_rate: float = pricing.HOLDING_RATE,
    max_discount: int = pricing.MAX_DISCOUNT,
    elasticity_limits: Sequence[float] = pricing.ELASTICITY_LIMITS,
) -> DataFrame:
    """Recommend discounts for slow-moving stock that best balance lost revenue and holding cost."""
    return pricing.clearance_discount_plan(
        Store.open(spark, store_dir),
        as_of or date.today(),
        horizon_days,
        slow_days=slow_days,
        holding_rate=holding_rate,
        max_discount=max_discount,
        elasticity_limits=elasticity_limits,
    )
