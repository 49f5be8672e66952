"""Forecast demand per product."""

from datetime import date, timedelta
from math import expm1, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    exp,
    floor,
    greatest,
    least,
    lit,
    median,
    try_divide,
    when,
)

from tillworks.functions.columns import sum_if
from tillworks.operators.sales import daily_sales
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Store

HALF_LIFE_DAYS = 60
DAILY_DECAY = log(2) / HALF_LIFE_DAYS
YEAR_DAYS = 365

# Lower bound on days on sale, so a new product's first order line does not inflate its rate.
MIN_DAYS_ON_SALE = 30

MAX_DAILY_VOLUME_RATIO = 4.0

# Pseudo-count of order lines that smooths a product's units per line toward the store average.
PRIOR_LINES = 10


def demand_forecast(
    store: Store,
    start: date,
    days: int = 30,
    busiest_day: float = MAX_DAILY_VOLUME_RATIO,
) -> DataFrame:
    """Forecast unit sales for `days` days from `start`, using only orders dated before it.

    A product's order line rate is an exponentially weighted average since its first sale, scaled by
    the store-wide seasonal lift for the same period last year. Most products have intermittent
    demand, so the forecast is the median, which minimises absolute error and is often 0.
    `actual_units` and `baseline_units` (the `days` days before `start`) support backtesting.

    A day with more than `busiest_day` times the median daily line count, such as a bulk import, is
    scaled down to that cap.
    """
    filtered_store = store.with_tables(
        order_items=store.order_items.filter(col("quantity") > 0),
        store_orders=store.dated_orders(last=start + timedelta(days=days - 1)),
    )
    history = materialize(
        daily_sales(filtered_store).select(
            "article",
            "line_count",
            "units",
            datediff(lit(start), "order_date").alias("age"),
        )
    )
    age = col("age")
    is_past = age > 0
    daily_totals = materialize(
        _daily_store_totals(history.filter(is_past), busiest_day)
    )
    seasonal_lift, avg_units_per_line = _seasonal_lift_and_units_per_line(
        daily_totals, days
    )

    with_damping = history.join(daily_totals.select("age", "damping"), "age", "left")
    product_stats = with_damping.groupBy("article").agg(
        F.max(age).alias("days_on_sale"),
        _daily_rate(age).alias("daily_lines"),
        sum_if(is_past, "line_count").alias("past_lines"),
        sum_if(is_past, "units").alias("past_units"),
        sum_if(~is_past, "units").alias("actual_units"),
        sum_if(age.between(1, days), "units").alias("baseline_units"),
    )
    forecast_lines = _poisson_median(col("daily_lines") * (days * seasonal_lift))
    units_per_line = (col("past_units") + PRIOR_LINES * avg_units_per_line) / (
        col("past_lines") + PRIOR_LINES
    )
    # A single order line is usually for one unit, regardless of the mean.
    forecast = when(
        forecast_lines > 0, 1 + (forecast_lines - 1) * units_per_line
    ).otherwise(0.0)
    return product_stats.filter(col("days_on_sale") > 0).select(
        "article", forecast.alias("forecast_units"), "actual_units", "baseline_units"
    )


def _daily_store_totals(df: DataFrame, busiest_day: float) -> DataFrame:
    """Aggregate store-wide order lines and units per day, with a damping factor for outliers."""
    line_count = col("line_count")
    totals = df.groupBy("age").agg(
        *(F.sum(name).alias(name) for name in ("line_count", "units"))
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    max_lines = busiest_day * median(line_count).over(Window.partitionBy())
    return totals.withColumn("damping", least(lit(1.0), max_lines / line_count))


def _seasonal_lift_and_units_per_line(
    daily_totals: DataFrame, days: int
) -> tuple[float, float]:
    """Return last year's seasonal lift for the period (1 if unknown) and mean units per line."""
    prior_year_age = col("age") - YEAR_DAYS
    prior_year_lines = sum_if(prior_year_age.between(1 - days, 0), "line_count")
    lift = try_divide(
        prior_year_lines / min(days, YEAR_DAYS), _daily_rate(prior_year_age)
    )
    seasonal_lift, units_per_line = daily_totals.agg(
        when(F.max(prior_year_age) >= MIN_DAYS_ON_SALE, lift),
        F.sum("units") / F.sum("line_count"),
    ).first()
    return seasonal_lift or 1.0, units_per_line or 1.0


def _daily_rate(age: Column) -> Column:
    """Build an aggregate of exponentially weighted order lines per day, for positive `age`."""
    weight = col("damping") * exp(age * -DAILY_DECAY)
    weighted_lines = sum_if(age > 0, col("line_count") * weight)
    days_on_sale = greatest(F.max(age), lit(MIN_DAYS_ON_SALE))
    weighted_days = (1 - exp(days_on_sale * -DAILY_DECAY)) / expm1(DAILY_DECAY)
    return weighted_lines / weighted_days


def _poisson_median(mean: Column) -> Column:
    return when(mean > log(2), floor(mean + 1 / 3)).otherwise(0)
