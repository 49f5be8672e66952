"""Client purchasing behavior over time.

Orders are pre-aggregated per client, so a high-volume account reduces to one row.
"""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnull, lag, lit, when

from tillworks.functions.columns import coalesce_zero
from tillworks.functions.dates import format_month_index, month_index
from tillworks.functions.money import AMOUNT_TYPE, SEGMENT_BOUNDS, spend_segment
from tillworks.operators.sales import client_sales, order_sales
from tillworks.scaling.joins import BalancedGroups
from tillworks.scaling.ordering import exact_quantiles
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Store

SCORE_LEVELS = 5
NO_SEGMENT = "none"


def client_rfm_scores(store: Store, as_of: date) -> DataFrame:
    """Score each client from 1 to 5 on recency, frequency and spend (RFM) up to `as_of`.

    A score is 1 plus the number of full quintiles of clients who are strictly worse, so ties get
    the same score. Counting the quintile bounds a client exceeds avoids a global ranking.
    """
    sales = order_sales(store, store.dated_orders(last=as_of)).withColumn(
        "order_count", lit(1)
    )
    totals = client_sales(
        store, sales, order_date=F.max, order_count=F.sum, revenue=F.sum
    )
    recency = datediff(lit(as_of), "order_date").cast("long").alias("recency_days")
    clients = materialize(totals.select("user_id", recency, "order_count", "revenue"))
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "spend_score": col("revenue"),
    }
    metric_values = clients.select(
        *(metric.cast(AMOUNT_TYPE).alias(name) for name, metric in metrics.items())
    ).unpivot([], list(metrics), "score", "merit")
    probabilities = {
        f"bound_{n}": Fraction(n, SCORE_LEVELS) for n in range(1, SCORE_LEVELS)
    }
    quintiles = exact_quantiles(metric_values, ["score"], "merit", probabilities)
    bounds = {name: metric_bounds for name, *metric_bounds in quintiles.collect()}

    def score_metric(name: str) -> Column:
        exceeded = (
            (metrics[name] > lit(bound)).cast("long") for bound in bounds.get(name, ())
        )
        return sum(exceeded, lit(1).cast("long")).alias(name)

    return clients.select("*", *map(score_metric, metrics))


def client_cohort_retention(store: Store) -> DataFrame:
    """Return monthly retention and revenue for client cohorts, by month of first purchase."""
    sales = order_sales(store, store.dated_orders()).withColumn(
        "month", month_index("order_date")
    )
    client_groups = BalancedGroups(store.orders, "user_id", weight=2)
    client_window = Window.partitionBy("user_id").orderBy("month")
    # A high-volume account has several subtotals per month, so count only the first as active.
    monthly_sales = client_groups.subtotals(sales, "month", revenue=F.sum).withColumns(
        {
            "cohort": F.min("month").over(client_window),
            "opens_month": ~lag("month").over(client_window).eqNullSafe(col("month")),
        }
    )
    activity = client_groups.join(monthly_sales, store.users.select("user_id"))
    cohort_metrics = activity.groupBy(
        "cohort", (col("month") - col("cohort")).cast("long").alias("months_since")
    ).agg(
        count_if("opens_month").alias("active_clients"),
        F.sum("revenue").alias("revenue"),
    )
    # The whole cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort"))
    return cohort_metrics.withColumn("cohort_size", cohort_size).select(
        format_month_index("cohort").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_clients",
        (col("active_clients") / col("cohort_size")).alias("retention"),
        "revenue",
    )


def client_segment_migration(
    store: Store, year: int, bounds: Sequence[int] = SEGMENT_BOUNDS
) -> DataFrame:
    """Summarize client transitions between spend segments from the previous year to `year`.

    A segment is based only on that year's revenue, and is 'none' for a year with no sales.
    """

    def get_year_revenue(target_year: int) -> Column:
        return when(F.year("order_date") == target_year, col("revenue"))

    def get_segment(revenue: str) -> Column:
        return when(isnull(revenue), NO_SEGMENT).otherwise(
            spend_segment(revenue, bounds)
        )

    sales = order_sales(
        store, store.dated_orders(date(year - 1, 1, 1), date(year, 12, 31))
    )
    by_year = sales.withColumns(
        {"before": get_year_revenue(year - 1), "after": get_year_revenue(year)}
    )
    return (
        client_sales(store, by_year, before=F.sum, after=F.sum)
        .groupBy(
            get_segment("before").alias("from_segment"),
            get_segment("after").alias("to_segment"),
        )
        .agg(
            count("*").alias("client_count"),
            coalesce_zero(F.sum("before")).alias("revenue_before"),
            coalesce_zero(F.sum("after")).alias("revenue_after"),
        )
    )
