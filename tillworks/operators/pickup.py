"""Pickup point analytics: lead times, daily load and pickup code collisions.

Orders are pre-aggregated by day or date range before any window function, so window partition size
is bounded by the calendar rather than by a pickup point's order volume.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from tillworks.functions.columns import sum_if
from tillworks.scaling.joins import skew_join
from tillworks.scaling.ordering import quantile_of_counts
from tillworks.sources.schema import STATUS_CANCELLED
from tillworks.sources.store import Store


def pickup_point_lead_times(store: Store) -> DataFrame:
    """Return order counts, cancellations and mean, median and p90 lead days per pickup point."""
    days, order_count = col("days"), col("orders")
    lead_days = when(
        _has_valid_dates(), datediff("delivery_date", "order_date").cast("long")
    )
    histogram = (
        store.orders.filter(isnotnull("point_id"))
        .join(store.statuses, "status_id", "left")
        .groupBy("point_id", lead_days.alias("days"))
        .agg(
            count("*").alias("orders"),
            count_if(col("status_name") == STATUS_CANCELLED).alias("cancelled"),
        )
    )
    window = Window.partitionBy("point_id")
    valid_count = F.sum(when(days.isNotNull(), order_count))
    cumulative_counts = histogram.withColumns(
        {
            "reached": valid_count.over(window.orderBy("days")),
            "total": valid_count.over(window),
        }
    )

    def compute_quantile(probability: Fraction) -> Column:
        return quantile_of_counts("days", col("reached"), col("total"), probability)

    return cumulative_counts.groupBy("point_id").agg(
        F.sum(order_count).alias("order_count"),
        F.sum("cancelled").alias("cancelled_orders"),
        sum_if(days.isNotNull(), order_count).alias("timed_orders"),
        (F.sum(days * order_count) / valid_count).alias("mean_days"),
        compute_quantile(Fraction(1, 2)).alias("median_days"),
        compute_quantile(Fraction(9, 10)).alias("p90_days"),
    )


def pickup_point_daily_load(store: Store, year: int) -> DataFrame:
    """Count the orders in transit, placed and due per pickup point and day of `year`.

    The load is a running sum that adds 1 on an order's first day in the year and subtracts 1 after
    its last, so each order produces two rows regardless of its transit time.
    """
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    order_date = col("order_date")
    due_date = col("delivery_date")
    orders = store.dated_orders(last=year_end).filter(
        isnotnull("point_id") & _has_valid_dates() & (due_date >= year_start)
    )
    bounds = array(
        greatest(order_date, lit(year_start)), least(due_date, lit(year_end))
    )
    day, is_start = col("day"), col("end") == 0
    events = (
        orders.select("*", posexplode(bounds).alias("end", "day"))
        .groupBy("point_id", "day")
        .agg(
            count_if(is_start).alias("starting"),
            count_if(~is_start).alias("ending"),
            count_if(is_start & (day == order_date)).alias("orders_placed"),
            count_if(~is_start & (day == due_date)).alias("orders_due"),
        )
    )
    window = Window.partitionBy("point_id").orderBy("day")
    intervals = events.withColumns(
        {
            "carried": F.sum(col("starting") - col("ending")).over(window),
            "quiet_days": datediff(lead(day).over(window), day) - 1,
        }
    )
    days_to_fill = when(col("carried") > 0, col("quiet_days")).otherwise(0)

    def get_event_count(name: str) -> Column:
        return when(col("offset") == 0, col(name)).otherwise(0)

    return intervals.withColumn(
        "offset", explode(sequence(lit(0), days_to_fill))
    ).select(
        "point_id",
        date_add(day, "offset").alias("day"),
        (col("carried") + get_event_count("ending")).alias("orders_under_way"),
        get_event_count("orders_placed").alias("orders_placed"),
        get_event_count("orders_due").alias("orders_due"),
    )


def pickup_code_clashes(store: Store) -> DataFrame:
    """Find orders with the same pickup point and code whose transit intervals overlap.

    Collisions are counted without enumerating pairs: the orders that start by an order's last day,
    minus those that end before its first day, minus the order itself.
    """
    code_keys = ["point_id", "receive_code"]
    interval_keys = [*code_keys, "order_date", "delivery_date"]
    orders = store.orders.dropna(subset=["order_id", *code_keys]).filter(
        _has_valid_dates()
    )
    events = (
        orders.groupBy(*interval_keys)
        .agg(count("*").alias("orders"))
        .select(
            "*", posexplode(array("order_date", "delivery_date")).alias("end", "day")
        )
    )
    # Sort starts before ends within a day, because intervals that share an endpoint still overlap.
    window = Window.partitionBy(*code_keys).orderBy("day", "end")
    is_start = col("end") == 0
    started_count = F.sum(when(is_start, col("orders")).otherwise(0)).over(window)
    ended_count = F.sum(when(is_start, 0).otherwise(col("orders"))).over(window)
    overlaps = (
        events.withColumn("term", when(is_start, -ended_count).otherwise(started_count))
        .groupBy(*interval_keys)
        .agg((F.sum("term") - 1).alias("clash_count"))
        .filter(col("clash_count") > 0)
    )
    return skew_join(orders, overlaps, interval_keys).select(
        "order_id", *code_keys, "clash_count"
    )


def _has_valid_dates() -> Column:
    """Check that both dates are set and delivery is on or after the order date."""
    return col("delivery_date") >= col("order_date")
