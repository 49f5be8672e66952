"""Score orders by cancellation risk."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from tillworks.functions.columns import coalesce_zero
from tillworks.models.logistic import fit_logistic, log_odds
from tillworks.scaling.joins import skew_join
from tillworks.sources.schema import STATUS_CANCELLED
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Store

# Pseudo-counts that smooth client and pickup point cancellation rates toward the store-wide rate.
PRIOR_ORDERS = {"user_id": 10, "point_id": 30}

LONG_WAIT_DAYS = 30


def order_cancellation_risk(
    store: Store, start: date, max_lead_days: int = LONG_WAIT_DAYS
) -> DataFrame:
    """Predict cancellation probability for orders on or after `start`, training on earlier orders.

    Features are the promised delivery lead time and the historical cancellation rates of the client
    and the pickup point. Lead time is capped at `max_lead_days`, since longer values are mostly
    mistyped dates. `cancelled` is the actual outcome, for evaluation; it does not affect the score.
    """
    is_train = col("order_date") < start
    lead_days = datediff("delivery_date", "order_date")
    lead_days = when(lead_days >= 0, least(lead_days, lit(max_lead_days)))
    is_cancelled = col("status_name") == STATUS_CANCELLED
    orders = materialize(
        store.dated_orders()
        .filter(isnotnull("order_id"))
        .join(store.statuses, "status_id")
        .select(
            "order_id",
            *PRIOR_ORDERS,
            is_cancelled.alias("cancelled"),
            when(is_train, is_cancelled.cast("int")).alias("outcome"),
            coalesce_zero(lead_days).alias("wait"),
            lead_days.isNull().cast("int").alias("wait_unknown"),
        )
    )
    n_train, n_cancelled = orders.agg(
        count("outcome"), coalesce_zero(F.sum("outcome"))
    ).first()
    base_rate = (n_cancelled + 1) / (n_train + 2)

    features_df = orders
    for key in PRIOR_ORDERS:
        features_df = _with_target_encoding(features_df, orders, key, base_rate)

    feature_cols = ["wait", "wait_unknown", *(f"{key}_record" for key in PRIOR_ORDERS)]
    model = fit_logistic(
        features_df.filter(isnotnull("outcome")), feature_cols, "outcome"
    )
    return features_df.filter(isnull("outcome")).select(
        "order_id", model.probability().alias("risk"), "cancelled"
    )


def _with_target_encoding(
    df: DataFrame, orders: DataFrame, key: str, base_rate: float
) -> DataFrame:
    """Add the smoothed log odds of cancellation among training orders with the same `key`.

    Each order's own outcome is excluded (leave-one-out) to prevent target leakage.
    """
    key_stats = materialize(
        orders.filter(isnotnull(key) & isnotnull("outcome"))
        .groupBy(key)
        .agg(count("*").alias("known"), F.sum("outcome").alias("cancellations"))
    )
    other_orders = coalesce_zero(col("known") - isnotnull("outcome").cast("int"))
    other_cancelled = coalesce_zero(col("cancellations") - coalesce_zero("outcome"))
    rate = (other_cancelled + PRIOR_ORDERS[key] * base_rate) / (
        other_orders + PRIOR_ORDERS[key]
    )
    return skew_join(df, key_stats, [key], "left").select(
        *df.columns, log_odds(rate).alias(f"{key}_record")
    )
