"""Streaming jobs over a store's files. Each processes all available files, then returns its table.

A rerun with the same `output_dir` reads only the files added since the previous run.
`files_per_batch` sets the micro-batch size. For long-running queries, see `tillworks.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillworks.sources.schema import ORDER_ITEMS, ORDERS, PRODUCT_CHANGES, PRODUCT_LOGS
from tillworks.sources.scratch import resolve_output_folder
from tillworks.sources.store import Store
from tillworks.sources.tables import StoredTable
from tillworks.streaming import audit, changes, sales
from tillworks.streaming.runner import read_stream


def stream_apply_product_changes(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge the stream of submitted changes into a stored catalog."""
    store = Store.open(spark, store_dir)
    folder = resolve_output_folder(spark, output_dir, "live_catalog")
    changes_stream = read_stream(store, PRODUCT_CHANGES, files_per_batch)
    changes.maintain_catalog(changes_stream, store.products, folder).awaitTermination()
    return _read_table(spark, folder, changes.CATALOG_TABLE)


def stream_change_validation(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Route streamed changes to the valid or quarantine table, and return their destinations."""
    store = Store.open(spark, store_dir)
    folder = resolve_output_folder(spark, output_dir, "screening")
    changes_stream = read_stream(store, PRODUCT_CHANGES, files_per_batch)
    changes.validate_changes(changes_stream, folder).awaitTermination()
    valid_df, quarantined_df = (
        _read_table(spark, folder, name).withColumn("destination", lit(name))
        for name in (changes.VALID_TABLE, changes.QUARANTINE_TABLE)
    )
    combined_df = valid_df.withColumn("faults", lit("")).unionByName(quarantined_df)
    return combined_df.select("seq", "change_type", "article", "destination", "faults")


def stream_low_stock_alerts(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit an alert each time a submitted change causes a product's stock to become low."""
    store = Store.open(spark, store_dir)
    folder = resolve_output_folder(spark, output_dir, "stock_alerts")
    changes_stream = read_stream(store, PRODUCT_CHANGES, files_per_batch)
    changes.maintain_low_stock_alerts(
        changes_stream, store.products, folder
    ).awaitTermination()
    return _read_table(spark, folder, changes.ALERTS_TABLE)


def stream_top_products(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the best-seller leaderboard from the stream of order lines."""
    store = Store.open(spark, store_dir)
    folder = resolve_output_folder(spark, output_dir, "best_sellers")
    lines_stream = read_stream(store, ORDER_ITEMS, files_per_batch)
    sales.maintain_leaderboard(lines_stream, store.products, folder).awaitTermination()
    return _read_table(spark, folder, sales.LEADERBOARD_TABLE)


def stream_client_segments(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each client's spend and tier from the stream of order lines."""
    store = Store.open(spark, store_dir)
    folder = resolve_output_folder(spark, output_dir, "segments")
    lines_stream = read_stream(store, ORDER_ITEMS, files_per_batch)
    sales.maintain_client_segments(lines_stream, store, folder).awaitTermination()
    return _read_table(spark, folder, sales.CLIENTS_TABLE)


def stream_daily_revenue(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update daily order counts and revenue from the order and order line streams."""
    store = Store.open(spark, store_dir)
    folder = resolve_output_folder(spark, output_dir, "daily_revenue")
    orders_stream = read_stream(store, ORDERS, files_per_batch)
    lines_stream = read_stream(store, ORDER_ITEMS, files_per_batch)
    sales.maintain_daily_revenue(
        orders_stream, lines_stream, store, folder
    ).awaitTermination()
    return _read_table(spark, folder, sales.DAYS_TABLE)


def stream_audit_activity(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count inserts, updates and deletes per hour in the audit stream."""
    store = Store.open(spark, store_dir)
    folder = resolve_output_folder(spark, output_dir, "activity")
    audit_stream = read_stream(store, PRODUCT_LOGS, files_per_batch)
    audit.maintain_audit_activity(audit_stream, folder).awaitTermination()
    return _read_table(spark, folder, audit.HOURS_TABLE)


def stream_editor_sessions(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize the audit stream by user."""
    store = Store.open(spark, store_dir)
    folder = resolve_output_folder(spark, output_dir, "sessions")
    audit_stream = read_stream(store, PRODUCT_LOGS, files_per_batch)
    audit.maintain_editor_sessions(audit_stream, folder).awaitTermination()
    return _read_table(spark, folder, audit.SESSIONS_TABLE)


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return StoredTable(spark, f"{folder}/{name}").read()
