"""Estimate price elasticity and plan clearance discounts for slow-moving stock."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    regr_slope,
    struct,
    transform,
    unix_date,
    when,
)

from tillworks.functions.columns import coalesce_zero
from tillworks.functions.money import AMOUNT_TYPE
from tillworks.functions.product_rules import applied_discount
from tillworks.operators.audit import extract_price_changes
from tillworks.operators.sales import daily_article_lines, product_sales
from tillworks.scaling.joins import skew_join
from tillworks.sources.store import Store

DISCOUNT_STEP = 5
MAX_DISCOUNT = 90
HOLDING_RATE = 0.15
ELASTICITY_LIMITS = (-4.0, -0.2)

# Category elasticities are shrunk toward the default, weighted as PRIOR_CHANGES price changes.
DEFAULT_ELASTICITY = -1.0
PRIOR_CHANGES = 50

# Pseudo-count added to each product's units sold, so unsold products have a nonzero sales rate.
PRIOR_UNITS = 1


def price_elasticity(store: Store, days: int = 28) -> DataFrame:
    """Estimate elasticity per category as the OLS slope of log demand change on log price change.

    Each logged price change is one observation, comparing the article's units sold in the `days`
    days after the change date with the `days` days before it. The slope is null unless there are
    at least two distinct price ratios.
    """
    price_changes = (
        extract_price_changes(store.product_logs)
        .filter((col("old_price") > 0) & (col("new_price") > 0))
        .select(
            "article",
            col("action_time").cast("date").alias("order_date"),
            log(_to_kopecks("new_price") / _to_kopecks("old_price")).alias(
                "price_step"
            ),
        )
    )
    article_window = Window.partitionBy("article").orderBy(unix_date("order_date"))
    change_dates = price_changes.select("article", "order_date").distinct()
    before, after = col("before"), col("after")
    demand_changes = (
        daily_article_lines(store)
        .unionByName(change_dates, allowMissingColumns=True)
        .withColumns(
            {
                "before": F.sum("units").over(article_window.rangeBetween(-days, -1)),
                "after": F.sum("units").over(article_window.rangeBetween(1, days)),
            }
        )
        .filter(isnull("units") & (before > 0) & (after > 0))
        .join(store.products.filter(isnotnull("category_id")), "article")
        .select(
            "article",
            "order_date",
            "category_id",
            log(after / before).alias("demand_step"),
        )
    )
    has_variance = F.min("price_step") < F.max("price_step")
    return (
        skew_join(price_changes, demand_changes, ["article", "order_date"])
        .groupBy("category_id")
        .agg(
            count("*").alias("change_count"),
            when(has_variance, regr_slope("demand_step", "price_step")).alias(
                "elasticity"
            ),
        )
    )


def clearance_discount_plan(
    store: Store,
    as_of: date,
    horizon_days: int = 365,
    history_days: int = 365,
    slow_days: int = 365,
    holding_rate: float = HOLDING_RATE,
    max_discount: int = MAX_DISCOUNT,
    elasticity_limits: Sequence[float] = ELASTICITY_LIMITS,
) -> DataFrame:
    """Propose a discount for each in-stock product with no sales or over `slow_days` of supply.

    Both criteria use sales over the last `history_days`. Starting from that sales rate, each extra
    percent off the current price multiplies demand by a constant factor derived from the category's
    elasticity. Elasticity is clamped to `elasticity_limits`, since estimates from few price changes
    are noisy.

    The candidates are the current discount and each higher step up to `max_discount`. The plan
    picks the one that maximises revenue over the next `horizon_days` minus the `holding_cost` of
    the remaining `stock_left`; ties go to the smallest discount. Holding a unit costs
    `holding_rate` times its list price per year until it sells at the current rate, with year t
    weighted by 1 / (1 + t), so slower-moving stock gets a deeper markdown.

    `action` is 'clear' if the stock sells out, 'reduce' for any other markdown, or else 'hold'.
    `markdown_cost` is the revenue given up through the extra discount on the expected units sold.
    """
    as_of_store = store.with_tables(store_orders=store.dated_orders(last=as_of))
    history_start = as_of - timedelta(days=history_days - 1)
    recent_store = store.with_tables(
        store_orders=store.dated_orders(history_start, as_of)
    )
    stock = col("stock")
    price = col("price")
    current = col("current_discount")
    units_sold = greatest(coalesce_zero("units"), lit(0))
    daily_sales_rate = (units_sold + PRIOR_UNITS) / history_days

    def units_at(discount: Column) -> Column:
        lift = exp(-col("elasticity") * (discount - current) / (100 - current))
        return least(daily_sales_rate * horizon_days * lift, stock)

    def revenue_at(discount: Column) -> Column:
        return units_at(discount) * price * (100 - discount) / 100

    def holding_cost_at(discount: Column) -> Column:
        remaining_stock = stock - units_at(discount)
        avg_holding_years = remaining_stock / (2 * 365 * daily_sales_rate)
        return remaining_stock * price * holding_rate * log1p(avg_holding_years)

    def score(discount: Column) -> Column:
        loss = holding_cost_at(discount) - revenue_at(discount)
        return struct(loss.alias("loss"), discount.alias("discount"))

    steps = lit(list(range(0, max_discount + 1, DISCOUNT_STEP)))
    candidates = transform(
        transform(steps, lambda step: greatest(step, current)), score
    )
    slow_movers = (
        product_sales(recent_store, how="left")
        .withColumn("current_discount", applied_discount())
        .filter(isnotnull("article") & (price > 0) & (current < 100))
        .filter(stock * history_days > units_sold * slow_days)
        .transform(skew_join, price_elasticity(as_of_store), ["category_id"], "left")
        .withColumn("elasticity", _regularized_elasticity(elasticity_limits))
        .withColumn("proposed_discount", array_min(candidates)["discount"])
    )
    proposed = col("proposed_discount")
    units = units_at(proposed)
    action = (
        when(units >= stock, "clear")
        .when(proposed > current, "reduce")
        .otherwise("hold")
    )
    return slow_movers.select(
        "article",
        "category_id",
        "stock",
        "price",
        units_sold.alias("recent_units"),
        "elasticity",
        "current_discount",
        "proposed_discount",
        action.alias("action"),
        units_at(current).alias("units_as_priced"),
        units.alias("expected_units"),
        (stock - units).alias("stock_left"),
        revenue_at(proposed).cast(AMOUNT_TYPE).alias("expected_revenue"),
        (units * price * (proposed - current) / 100)
        .cast(AMOUNT_TYPE)
        .alias("markdown_cost"),
        holding_cost_at(proposed).cast(AMOUNT_TYPE).alias("holding_cost"),
    )


def _to_kopecks(price_col: str) -> Column:
    """Convert a price to whole kopecks as a double, so equal ratios give identical quotients."""
    return (col(price_col) * 100).cast("double")


def _regularized_elasticity(limits: Sequence[float]) -> Column:
    n_changes = when(isnotnull("elasticity"), col("change_count")).otherwise(0)
    smoothed = (
        coalesce_zero("elasticity") * n_changes + DEFAULT_ELASTICITY * PRIOR_CHANGES
    ) / (n_changes + PRIOR_CHANGES)
    lower_bound, upper_bound = map(lit, limits)
    return least(greatest(smoothed, lower_bound), upper_bound)
