"""Sales tables and revenue analyses beyond the standard reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    isnotnull,
    lag,
    last,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from tillworks.functions.columns import coalesce_zero, sum_if
from tillworks.functions.dates import format_month_index, month_index
from tillworks.functions.money import AMOUNT_TYPE, amount, rounded_ratio
from tillworks.functions.product_rules import DEEP_DISCOUNT_THRESHOLD, applied_discount
from tillworks.operators.audit import extract_price_changes
from tillworks.operators.changes import merge_changes
from tillworks.operators.sales import (
    daily_article_lines,
    product_lines,
    product_sales,
    sale_lines,
)
from tillworks.scaling.ordering import SlicedWindow, count_before, sum_after, sum_before
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Store

# Cumulative revenue percentages at which classes A and B end.
ABC_BOUNDS = (80, 95)


def order_totals(store: Store) -> DataFrame:
    """Return line count, sale count, units sold and revenue for each order with a non-null id."""
    is_sale = isnotnull("price")
    totals = (
        product_lines(store, "left")
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            count_if(is_sale).alias("sale_lines"),
            sum_if(is_sale, "quantity").alias("units"),
            F.sum(amount("quantity")).alias("revenue"),
        )
    )
    measures = (
        coalesce_zero(name).alias(name) for name in totals.columns if name != "order_id"
    )
    return (
        store.orders.filter(isnotnull("order_id"))
        .join(totals, "order_id", "left")
        .select("order_id", "order_date", "user_id", "status_id", *measures)
    )


def sales_line_facts(store: Store) -> DataFrame:
    """Enrich every order line with order, client and product details, null where unmatched."""
    # Denormalize orders and products first, so the lines go through two joins instead of six.
    orders = store.orders.join(store.users, "user_id", "left").join(
        store.statuses, "status_id", "left"
    )
    products = store.products.join(store.categories, "category_id", "left").join(
        store.manufacturers, "manufacturer_id", "left"
    )
    return (
        product_lines(store.with_tables(products=products), "left")
        .join(orders, "order_id", "left")
        .select(
            "order_item_id",
            "order_id",
            "article",
            "quantity",
            "order_date",
            "point_id",
            "user_id",
            "full_name",
            "status_name",
            "product_name",
            "category_name",
            "manufacturer_name",
            "price",
            amount("quantity").alias("revenue"),
        )
    )


def revenue_reconciliation(store: Store) -> DataFrame:
    """Aggregate all lines by whether they have a product, order, date, client and status.

    Each report requires a different subset of the five, which is why their totals differ.
    """

    def with_flag(df: DataFrame, flag: str) -> DataFrame:
        return df.withColumn(flag, lit(True))

    per_order = (
        product_lines(
            store.with_tables(products=with_flag(store.products, "product")), "left"
        )
        .groupBy("order_id", "product")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum(amount("quantity")).alias("revenue"),
        )
    )
    orders = (
        with_flag(store.orders, "order")
        .join(with_flag(store.users, "client"), "user_id", "left")
        .join(with_flag(store.statuses, "status"), "status_id", "left")
        .withColumnRenamed("order_date", "date")
    )
    presence_columns = ("product", "order", "date", "client", "status")
    return (
        per_order.join(orders, "order_id", "left")
        .groupBy(
            *(isnotnull(column).alias(f"has_{column}") for column in presence_columns)
        )
        .agg(*(F.sum(name).alias(name) for name in ("line_count", "units", "revenue")))
    )


def sales_cube(store: Store) -> DataFrame:
    """Aggregate units, revenue and exact distinct orders by month, category and manufacturer.

    Every subtotal is included. The all_* flags distinguish subtotals from actual null values.
    """
    grouping_sets = [
        ["category_id", "manufacturer_id"],
        ["category_id"],
        ["manufacturer_id"],
        [],
    ]
    monthly = (
        sale_lines(store)
        .withColumn("month", month_index("order_date"))
        .groupingSets(
            [["month", *names] for names in grouping_sets], "month", *grouping_sets[0]
        )
        .agg(
            (grouping("category_id") == 1).alias("all_categories"),
            (grouping("manufacturer_id") == 1).alias("all_manufacturers"),
            F.sum("quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
            count_distinct("order_id").alias("order_count"),
        )
    )
    # Each order belongs to one month, so distinct order counts are additive across months. Rolling
    # up months afterwards halves the copies of each line that the distinct count has to shuffle.
    return (
        monthly.withColumn("all_months", explode(lit([False, True])))
        .groupBy(
            "all_months",
            "all_categories",
            "all_manufacturers",
            when(~col("all_months"), format_month_index("month")).alias("month"),
            "category_id",
            "manufacturer_id",
        )
        .agg(*(F.sum(name).alias(name) for name in ("units", "revenue", "order_count")))
    )


def category_revenue_trend(store: Store) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year growth.

    Each category covers every month from the store's first sale to its last, with gaps zero-filled.
    """
    monthly = materialize(
        _monthly_product_sales(store)
        .groupBy("category_id", "month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    month_range = monthly.agg(sequence(F.min("month"), F.max("month"))).scalar()
    calendar = store.categories.select("category_id", month_range.alias("span")).select(
        "category_id", explode("span").alias("month")
    )
    month_window = Window.partitionBy("category_id").orderBy("month")

    def compute_growth(lag_months: int) -> Column:
        baseline = lag("revenue", lag_months).over(month_window)
        return try_divide(
            (col("revenue") - baseline).cast("double"), baseline.cast("double")
        )

    return (
        calendar.join(monthly, ["category_id", "month"], "left")
        .withColumn("revenue", coalesce_zero("revenue"))
        .withColumns(
            {"month_growth": compute_growth(1), "year_growth": compute_growth(12)}
        )
        .withColumn("month", format_month_index("month"))
    )


def top_products_per_category(store: Store, n: int = 3) -> DataFrame:
    """Return the top `n` products by units per category and month, breaking ties by article."""
    # Spark applies the rank limit before the shuffle, so a large category sends n rows per task.
    rank_window = Window.partitionBy("category_id", "month").orderBy(
        desc("units"), "article"
    )
    return (
        _monthly_product_sales(store)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= n)
        .select(
            "category_id",
            format_month_index("month").alias("month"),
            col("place").cast("long"),
            "article",
            "product_name",
            "units",
            "revenue",
        )
    )


def product_abc_classes(
    store: Store, bounds: tuple[int, int] = ABC_BOUNDS
) -> DataFrame:
    """Rank products with positive revenue and classify by the revenue share ranked above each."""
    revenue = col("revenue")
    product_revenue = materialize(
        product_sales(store).filter(revenue > 0).select("article", "revenue")
    )
    ranked = SlicedWindow(product_revenue, [], [-revenue, "article"]).scan(
        product_revenue,
        better=count_before(),
        ahead=sum_before(revenue),
        behind=sum_after(revenue),
    )
    preceding_revenue = col("ahead")
    total_revenue = preceding_revenue + revenue + col("behind")
    a_cutoff, b_cutoff = bounds
    return ranked.select(
        "article",
        (col("better") + 1).alias("position"),
        "revenue",
        (preceding_revenue + revenue).alias("cumulative_revenue"),
        when(preceding_revenue * 100 < total_revenue * a_cutoff, "A")
        .when(preceding_revenue * 100 < total_revenue * b_cutoff, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def discount_cost(
    store: Store, deep_threshold: int = DEEP_DISCOUNT_THRESHOLD
) -> DataFrame:
    """Return list and net revenue per category, with total and deep discounts at current rates."""
    cost_x100 = (col("revenue") * applied_discount()).cast(AMOUNT_TYPE)
    deep_cost_x100 = sum_if(applied_discount() > deep_threshold, cost_x100)
    return (
        product_sales(store)
        .groupBy("category_id")
        .agg(
            F.sum("revenue").alias("list_revenue"),
            rounded_ratio(F.sum(cost_x100), lit(100)).alias("discount_amount"),
            rounded_ratio(deep_cost_x100, lit(100)).alias("deep_discount_amount"),
        )
        .withColumn("net_revenue", col("list_revenue") - col("discount_amount"))
    )


def revenue_at_historical_prices(store: Store) -> DataFrame:
    """Return monthly revenue at current prices and at the prices as of each order date.

    The historical price is the old price of the article's first logged change on a later day.
    Sales and changes are each aggregated to one row per article and day, then unioned into one
    timeline, which avoids a range join between an article's sales and its changes.
    """
    first_changes = (
        extract_price_changes(store.product_logs)
        .groupBy("article", col("action_time").cast("date").alias("order_date"))
        .agg(min_by("old_price", struct("action_time", "log_id")).alias("old_price"))
    )
    timeline = daily_article_lines(store).unionByName(
        first_changes, allowMissingColumns=True
    )
    # Sort newest first, with sales before a same-day change so they do not pick up its old price.
    backfill_window = (
        Window.partitionBy("article")
        .orderBy(desc("order_date"), asc_nulls_first("old_price"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    historical_price = coalesce("logged_price", "price")
    return (
        timeline.withColumn(
            "logged_price", last("old_price", ignorenulls=True).over(backfill_window)
        )
        .filter(isnotnull("line_count"))
        .join(store.products, "article")
        .groupBy(month_index("order_date").alias("month"))
        .agg(
            F.sum(amount("units")).alias("current_revenue"),
            F.sum(amount("units", historical_price)).alias("historical_revenue"),
            sum_if(historical_price != col("price"), "line_count").alias(
                "repriced_lines"
            ),
        )
        .withColumn("month", format_month_index("month"))
    )


def change_impact_on_revenue(store: Store) -> DataFrame:
    """Compare monthly revenue before and after pending changes, which reprice all past sales."""
    merged = merge_changes(store.products, store.product_changes).products()
    return (
        _monthly_article_units(store)
        .join(store.products.select("article", "price"), "article", "left")
        .join(
            merged.select("article", col("price").alias("new_price")), "article", "left"
        )
        .groupBy("month")
        .agg(
            coalesce_zero(F.sum(amount("units"))).alias("revenue_before"),
            coalesce_zero(F.sum(amount("units", "new_price"))).alias("revenue_after"),
        )
        .withColumn("month", format_month_index("month"))
        .withColumn("difference", col("revenue_after") - col("revenue_before"))
    )


def _monthly_article_units(store: Store) -> DataFrame:
    return (
        store.order_items.join(store.dated_orders(), "order_id")
        .groupBy("article", month_index("order_date").alias("month"))
        .agg(F.sum("quantity").alias("units"))
    )


def _monthly_product_sales(store: Store) -> DataFrame:
    """Return monthly units and revenue for each product in a known category."""
    products = store.products.join(store.categories, "category_id", "left_semi")
    monthly_sales = _monthly_article_units(store).join(products, "article")
    return monthly_sales.withColumn("revenue", amount("units"))
