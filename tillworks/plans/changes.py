"""Jobs that apply submitted catalog changes.

The jobs that apply changes publish a new store in `output_dir` and leave the source unchanged. The
new catalog, the appended audit rows and the `rejected_changes` table are published atomically.
Changes are read from the store's change feed unless `changes_path` points to other Parquet files.
Rerunning a completed job returns the existing result, or raises FileExistsError if its inputs
have changed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillworks.functions.columns import coalesce_zero
from tillworks.functions.frames import union_all
from tillworks.operators import changes
from tillworks.sources.schema import (
    MERGED_PRODUCTS,
    PRODUCT_CHANGES,
    PRODUCT_LOGS,
    PRODUCTS,
    REJECTED_CHANGES,
    Table,
)
from tillworks.sources.scratch import resolve_output_folder, scratch_scope
from tillworks.sources.store import Store, is_published, publish_store
from tillworks.sources.tables import publish_table

MergeOperator = Callable[[DataFrame, DataFrame], changes.Merge]


def apply_product_changes(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    changes_path: str | None = None,
) -> DataFrame:
    """Apply a mixed batch of inserts, updates and deletes, and return the new catalog."""
    store = _open(spark, store_dir, changes_path)
    return _merge_and_publish(store, changes.merge_changes, output_dir).table(
        MERGED_PRODUCTS
    )


def insert_products(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    changes_path: str | None = None,
) -> DataFrame:
    """Apply only the submitted inserts, and return the new catalog."""
    store = _open(spark, store_dir, changes_path)
    return _merge_and_publish(store, changes.insert_products, output_dir).table(
        MERGED_PRODUCTS
    )


def update_products(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    changes_path: str | None = None,
) -> DataFrame:
    """Apply only the submitted updates, and return the new catalog."""
    store = _open(spark, store_dir, changes_path)
    return _merge_and_publish(store, changes.update_products, output_dir).table(
        MERGED_PRODUCTS
    )


def delete_products(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    changes_path: str | None = None,
) -> DataFrame:
    """Apply only the submitted deletes, and return the remaining products."""
    store = _open(spark, store_dir, changes_path)
    return _merge_and_publish(store, changes.delete_products, output_dir).products


def save_changes(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    changes_path: str | None = None,
) -> DataFrame:
    """Apply a mixed batch, and return each written table's row count before and after the merge."""
    source_store = _open(spark, store_dir, changes_path)
    merged_store = _merge_and_publish(source_store, changes.merge_changes, output_dir)

    def row_count(store: Store, table: Table) -> Column:
        return store.table(table).agg(count("*")).scalar()

    # Each merge writes a new rejected changes table, so its prior row count is zero.
    counts_before = {
        table: row_count(source_store, table) for table in (PRODUCTS, PRODUCT_LOGS)
    }
    return union_all(
        spark.range(1).select(
            lit(table.name).alias("table_name"),
            counts_before.get(table, lit(0)).alias("rows_before"),
            row_count(merged_store, table).alias("rows_after"),
        )
        for table in (*counts_before, REJECTED_CHANGES)
    )


def rejected_product_changes(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    changes_path: str | None = None,
) -> DataFrame:
    """Write the changes a merge rejects to a quarantine table, and return them with reasons."""
    store = _open(spark, store_dir, changes_path)
    with scratch_scope():
        rejected_df = changes.merge_changes(
            store.products, store.product_changes
        ).rejected()
        published_df = publish_table(
            rejected_df, resolve_output_folder(spark, output_dir, REJECTED_CHANGES.name)
        )
    return published_df.select("seq", "change_type", "article", "user_name", "reason")


def append_audit(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    changes_path: str | None = None,
) -> DataFrame:
    """Append one audit log row per accepted change, and return the new rows.

    Only the new rows are written. The store in `output_dir` references the source store's files
    for all other data.
    """
    store = _open(spark, store_dir, changes_path)
    existing_logs_df = store.product_logs
    folder = resolve_output_folder(spark, output_dir, PRODUCT_LOGS.name)
    if not is_published(
        spark, folder, lineage := _lineage_metadata(store, append_audit.__name__)
    ):
        with scratch_scope():
            new_logs_df = changes.merge_changes(
                store.products, store.product_changes
            ).audit(existing_logs_df)
            base_store = store.without(PRODUCT_CHANGES)
            publish_store(folder, base_store, {PRODUCT_LOGS.name: new_logs_df}, lineage)
    all_logs_df = Store.open(spark, folder).product_logs
    return all_logs_df.filter(
        col("log_id") > existing_logs_df.agg(coalesce_zero(F.max("log_id"))).scalar()
    )


def assign_ids(
    spark: SparkSession, store_dir: str, changes_path: str | None = None
) -> DataFrame:
    """Map each accepted change's seq to the log_id assigned to its audit row."""
    store = _open(spark, store_dir, changes_path)
    accepted_df = changes.merge_changes(
        store.products, store.product_changes
    ).accepted()
    change_keys_df = accepted_df.select("seq", "change_type", "article")
    return changes.assign_ids(store.product_logs, change_keys_df, "log_id", ["seq"])


def product_diff(
    spark: SparkSession, store_dir: str, changes_path: str | None = None
) -> DataFrame:
    """Return a field-level diff between each product's latest submitted update and the catalog."""
    store = _open(spark, store_dir, changes_path)
    return changes.product_diff(
        store.products, changes.proposed_versions(store.product_changes)
    )


def _open(spark: SparkSession, store_dir: str, changes_path: str | None) -> Store:
    return Store.open(spark, store_dir).with_path(PRODUCT_CHANGES, changes_path)


def _lineage_metadata(store: Store, job_name: str) -> dict[str, str]:
    return {
        "job": job_name,
        "inputs": store.fingerprint([PRODUCTS, PRODUCT_CHANGES, PRODUCT_LOGS]),
    }


def _merge_and_publish(
    store: Store, operator: MergeOperator, output_dir: str | None
) -> Store:
    """Publish the merged store, or reuse it if a previous run of the same merge published it."""
    folder = resolve_output_folder(store.spark, output_dir, operator.__name__)
    if is_published(
        store.spark, folder, lineage := _lineage_metadata(store, operator.__name__)
    ):
        return Store.open(store.spark, folder)
    with scratch_scope():
        merge_result = operator(store.products, store.product_changes)
        new_rows_by_table = {
            PRODUCTS.name: merge_result.products(),
            PRODUCT_LOGS.name: merge_result.audit(store.product_logs),
            REJECTED_CHANGES.name: merge_result.rejected(),
        }
        return publish_store(
            folder, store.without(PRODUCTS, PRODUCT_CHANGES), new_rows_by_table, lineage
        )
