"""Jobs that list, repair and analyse the audit trail."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import audit
from tillworks.sources.exports import ReportRunExports
from tillworks.sources.scratch import resolve_output_folder
from tillworks.sources.store import Store
from tillworks.sources.tables import publish_table

# Maps audit log columns to the export headers that store staff are familiar with.
AUDIT_LOG_HEADINGS = {
    "action_time": "Дата",
    "user_name": "Пользователь",
    "action": "Действие",
    "article": "Артикул",
    "product_name": "Товар",
    "details": "Изменения",
}


def audit_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the full audit trail, newest entry first."""
    return audit.audit_history(Store.open(spark, store_dir).product_logs)


def audit_history_export(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export the audit trail as CSV, newest entry first, and return the records read back."""
    name = "audit_history"
    store = Store.open(spark, store_dir)
    run = ReportRunExports.start(store, name, output_dir, run_time)
    run.export(
        name, store.product_logs.orderBy("log_id", ascending=False), AUDIT_LOG_HEADINGS
    )
    return run.read(name, AUDIT_LOG_HEADINGS)


def audit_field_changes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Parse audit entry details into individual field changes."""
    return audit.audit_field_changes(Store.open(spark, store_dir).product_logs)


def audit_merge_double_entries(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated audit trail, merging each change logged twice into one row."""
    deduplicated = audit.audit_merge_double_entries(
        Store.open(spark, store_dir).product_logs
    )
    return publish_table(
        deduplicated, resolve_output_folder(spark, output_dir, "repaired_logs")
    )


def price_history(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each product's price history as a table of validity periods."""
    periods = audit.price_history(Store.open(spark, store_dir).product_logs)
    return publish_table(
        periods, resolve_output_folder(spark, output_dir, "price_history")
    )


def catalog_as_of(
    spark: SparkSession, store_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Reconstruct price, discount, stock and warranty at `as_of` (default: start of this year)."""
    as_of = as_of or datetime(datetime.now().year, 1, 1)
    return audit.catalog_as_of(Store.open(spark, store_dir), as_of)


def audit_drift(spark: SparkSession, store_dir: str) -> DataFrame:
    """Find product values that were changed without an audit entry."""
    return audit.audit_drift(Store.open(spark, store_dir))


def orphan_article_causes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Explain why ordered articles are missing from the catalog."""
    return audit.orphan_article_causes(Store.open(spark, store_dir))


def unauthorized_edits(spark: SparkSession, store_dir: str) -> DataFrame:
    """List non-admin users who changed the catalog."""
    return audit.unauthorized_edits(Store.open(spark, store_dir))
