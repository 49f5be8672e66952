"""Repeat purchase prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from tillworks.models.logistic import fit_logistic
from tillworks.sources.store import Store

YEAR_DAYS = 365
RECENT_SPANS = (30, 90, 180, 365)


def repeat_purchase_prediction(store: Store, start: date, days: int = 90) -> DataFrame:
    """Predict the probability that each user with an order before `start` reorders within `days`.

    The model is trained on two earlier snapshots whose labels were known by `start`: the most
    recent one possible, and one from a year earlier to capture seasonality. `returned` is the
    actual outcome, included for evaluation only; it does not affect the prediction.
    """
    latest = _snapshot(store, start - timedelta(days=days), same_season=False)
    years_back = -(-days // YEAR_DAYS)
    seasonal = _snapshot(
        store, start - timedelta(days=years_back * YEAR_DAYS), same_season=True
    )
    current = _snapshot(store, start, same_season=True)

    label = coalesce(col("wait") < days, lit(False)).alias("returned")
    feature_columns = [
        name for name in current.columns if name not in ("user_id", "wait")
    ]
    model = fit_logistic(
        latest.unionByName(seasonal).select("*", label), feature_columns, "returned"
    )
    return current.select("user_id", model.probability().alias("probability"), label)


def _snapshot(store: Store, cutoff: date, same_season: bool) -> DataFrame:
    """Build client features from orders before `cutoff`; `wait` is the days to the next order."""
    age_days = datediff(lit(cutoff), "order_date")
    prior_order_age = when(age_days > 0, age_days)
    clients = (
        store.dated_orders()
        .groupBy("user_id")
        .agg(
            F.min(when(age_days <= 0, -age_days)).alias("wait"),
            F.min(prior_order_age).alias("silence"),
            F.max(prior_order_age).alias("tenure"),
            count(prior_order_age).alias("orders"),
            *(
                count_if(prior_order_age <= span).alias(f"orders_{span}")
                for span in RECENT_SPANS
            ),
        )
        .filter(col("orders") > 0)
        .join(store.users.select("user_id"), "user_id")
    )
    # `missed` is the expected order count since the last order, at the client's historical rate.
    active_days = col("tenure") - col("silence") + RECENT_SPANS[0]
    clients = clients.withColumn("missed", col("orders") * col("silence") / active_days)
    feature_columns = [
        name for name in clients.columns if name not in ("user_id", "wait")
    ]
    return clients.select(
        "user_id",
        "wait",
        *(log1p(name).alias(name) for name in feature_columns),
        lit(float(same_season)).alias("same_season"),
    )
