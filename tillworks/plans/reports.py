"""Standard report jobs. Each report is exported as CSV and recorded in the run history."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tillworks.functions.frames import union_all
from tillworks.functions.money import SEGMENT_BOUNDS
from tillworks.functions.product_rules import LOW_STOCK_THRESHOLD
from tillworks.operators import reports
from tillworks.operators.sales import order_sales
from tillworks.session import run_concurrently
from tillworks.sources.exports import ReportRunExports
from tillworks.sources.scratch import checkpoint, materialize, scratch_scope
from tillworks.sources.store import Store

# Each report's exported columns, mapped to the CSV headers familiar to the store's staff.
HEADINGS = {
    "top_products": {
        "product_name": "Название",
        "article": "Артикул",
        "category_name": "Категория",
        "units": "Продано",
        "revenue": "Выручка",
        "order_count": "Заказов",
    },
    "revenue_by_month": {
        "month": "Месяц",
        "order_count": "Заказов",
        "revenue": "Выручка",
        "growth_pct": "Рост (%)",
        "cumulative_revenue": "Накоп. выручка",
    },
    "products_without_sales": {
        "article": "Артикул",
        "product_name": "Товар",
        "category_name": "Категория",
        "price": "Цена",
        "stock": "Остаток",
    },
    "client_segmentation": {
        "full_name": "Клиент",
        "order_count": "Заказов",
        "revenue": "Всего (Р)",
        "avg_order": "Ср. чек (Р)",
        "segment": "Сегмент",
    },
    "discount_above_average": {
        "product_name": "Товар",
        "category_name": "Категория",
        "discount": "Скидка (%)",
        "category_avg": "Ср. по кат. (%)",
        "excess": "Разница (%)",
    },
    "low_stock": {
        "product_name": "Товар",
        "article": "Артикул",
        "category_name": "Категория",
        "stock": "Остаток",
        "supplier_name": "Поставщик",
        "recent_units": "Продано/30дн",
    },
    "loyal_clients": {
        "full_name": "Клиент",
        "order_count": "Заказов",
        "units": "Товаров",
        "units_pct": "% Товаров",
        "revenue": "Сумма (Р)",
        "avg_order": "Ср. стоимость (Р)",
    },
    "order_status_stats": {
        "status_name": "Статус",
        "order_count": "Заказов",
        "orders_pct": "% Заказов",
        "revenue": "Сумма (Р)",
        "avg_order": "Ср. стоимость (Р)",
    },
}
REPORT_NAMES = tuple(HEADINGS)


def top_products(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    n: int = reports.BEST_SELLERS_LIMIT,
) -> DataFrame:
    """Export and return the best-selling products by units."""
    store = Store.open(spark, store_dir)
    report_df = reports.top_products(store, n)
    return _export_and_return_report(
        "top_products", store, report_df, output_dir, run_time
    )


def revenue_by_month(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export and return monthly order counts and revenue, with the running total and growth."""
    store = Store.open(spark, store_dir)
    report_df = reports.revenue_by_month(store)
    return _export_and_return_report(
        "revenue_by_month", store, report_df, output_dir, run_time
    )


def products_without_sales(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export and return the products that have never been ordered."""
    store = Store.open(spark, store_dir)
    report_df = reports.products_without_sales(store)
    return _export_and_return_report(
        "products_without_sales", store, report_df, output_dir, run_time
    )


def client_segmentation(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    bounds: Sequence[int] = SEGMENT_BOUNDS,
) -> DataFrame:
    """Export and return each client's total spend and spend tier."""
    store = Store.open(spark, store_dir)
    report_df = reports.client_segmentation(store, bounds)
    return _export_and_return_report(
        "client_segmentation", store, report_df, output_dir, run_time
    )


def discount_above_average(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export and return the products whose discount exceeds their category's average."""
    store = Store.open(spark, store_dir)
    report_df = reports.discount_above_average(store)
    return _export_and_return_report(
        "discount_above_average", store, report_df, output_dir, run_time
    )


def low_stock(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    threshold: int = LOW_STOCK_THRESHOLD,
    days: int = reports.RECENT_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Export and return low-stock products, with their supplier and recent demand."""
    store = Store.open(spark, store_dir)
    report_df = reports.low_stock(
        store, threshold, days, as_of or (run_time or datetime.now()).date()
    )
    return _export_and_return_report(
        "low_stock", store, report_df, output_dir, run_time
    )


def loyal_clients(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    more_than: int = reports.LOYAL_AFTER_ORDERS,
) -> DataFrame:
    """Export and return repeat clients, with their units, spend and average order value."""
    store = Store.open(spark, store_dir)
    report_df = reports.loyal_clients(store, more_than)
    return _export_and_return_report(
        "loyal_clients", store, report_df, output_dir, run_time
    )


def order_status_stats(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export and return the distribution of orders and revenue by order status."""
    store = Store.open(spark, store_dir)
    report_df = reports.order_status_stats(store)
    return _export_and_return_report(
        "order_status_stats", store, report_df, output_dir, run_time
    )


def orders_in_period(
    spark: SparkSession,
    store_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return orders in a date range, month to date by default, with their status and client."""
    end = end or date.today()
    return reports.orders_in_period(
        Store.open(spark, store_dir), start or end.replace(day=1), end
    )


def report_batch_export(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    names: Sequence[str] = REPORT_NAMES,
    as_of: date | None = None,
) -> DataFrame:
    """Export the selected standard reports, and return the row count read back from each export.

    `run_time` defaults to now and `as_of` to the run date. A rerun with the same folder and run
    time only completes missing outputs, or raises FileExistsError if the store has changed.
    """
    if unknown_names := [name for name in names if name not in HEADINGS]:
        raise ValueError(
            f"unknown reports: {', '.join(unknown_names)}; choose from {REPORT_NAMES}"
        )
    if not names:
        raise ValueError("name at least one report")
    names = list(dict.fromkeys(names))
    store = Store.open(spark, store_dir)
    run = ReportRunExports.start(store, "reports", output_dir, run_time)

    with scratch_scope():
        builders = _report_builders(store, as_of or run.time.date())
        pending_reports = {
            name: builders[name]() for name in names if not run.has_export(name)
        }
        run_concurrently(
            spark,
            lambda name: run.export(name, pending_reports[name], HEADINGS[name]),
            pending_reports,
        )
    for name in names:
        run.record(name)
    return _export_summary(run, names)


def _report_builders(store: Store, as_of: date) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each report. Order totals are computed once and shared between them."""

    @cache
    def get_order_sales() -> DataFrame:
        required_columns = ("order_date", "user_id", "status_id", "units", "revenue")
        return materialize(order_sales(store).select(*required_columns))

    return {
        "top_products": lambda: reports.top_products(store),
        "revenue_by_month": lambda: reports.revenue_by_month(
            store, sold=get_order_sales()
        ),
        "products_without_sales": lambda: reports.products_without_sales(store),
        "client_segmentation": lambda: reports.client_segmentation(
            store, sold=get_order_sales()
        ),
        "discount_above_average": lambda: reports.discount_above_average(store),
        "low_stock": lambda: reports.low_stock(store, as_of=as_of),
        "loyal_clients": lambda: reports.loyal_clients(store, sold=get_order_sales()),
        "order_status_stats": lambda: reports.order_status_stats(
            store, sold=get_order_sales()
        ),
    }


def _export_summary(run: ReportRunExports, names: Sequence[str]) -> DataFrame:
    """Count each report's exported records and history entries in one aggregation."""
    is_record = col("is_record")
    history_df = run.history().filter(col("report").isin(names))
    export_dfs = (
        run.read(name, HEADINGS[name]).select(lit(name).alias("report"))
        for name in names
    )
    path = coalesce(
        *(when(col("report") == name, run.relative_path(name)) for name in names)
    )
    return (
        union_all(export_dfs)
        .withColumn("is_record", lit(True))
        .unionByName(history_df.select("report", lit(False).alias("is_record")))
        .groupBy("report", path.alias("path"))
        .agg(
            count_if(is_record).alias("row_count"),
            count_if(~is_record).alias("history_entries"),
        )
    )


def _export_and_return_report(
    name: str,
    store: Store,
    report_df: DataFrame,
    output_dir: str | None,
    run_time: datetime | None,
) -> DataFrame:
    """Checkpoint a sorted report to avoid recomputation, then export and return it."""
    run = ReportRunExports.start(store, name, output_dir, run_time)
    report_df = checkpoint(report_df)
    run.export(name, report_df, HEADINGS[name])
    return report_df
