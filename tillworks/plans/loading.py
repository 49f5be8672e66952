"""Jobs that ingest the store's raw exports, validate constraints and repair invalid rows."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from tillworks.functions.frames import union_all
from tillworks.operators import quality, repairs
from tillworks.session import run_concurrently
from tillworks.sources.raw import has_export, read_export
from tillworks.sources.schema import (
    CORE_TABLES,
    FEED_TABLES,
    OPTIONAL_TABLES,
    ORDER_REPAIRS,
    PRODUCTS,
    QUARANTINE_TABLES,
    Table,
)
from tillworks.sources.scratch import resolve_output_folder, scratch_scope
from tillworks.sources.store import (
    Store,
    is_published,
    publish_store,
    parse_date_columns,
)


def load_store(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Load raw exports into a typed store, and return row, null and parse error counts per column.

    `file_format` is parquet, orc or csv. Unparseable dates become null. All other values are
    unchanged, and no rows are dropped. All tables are published atomically, and any job can use
    `output_dir` as its store. Feeds located alongside Parquet exports are not copied; the new
    store references them in place.
    """
    optional_tables = (
        t for t in OPTIONAL_TABLES if has_export(spark, store_dir, t, file_format)
    )
    tables = [*CORE_TABLES, *optional_tables]
    read_table = partial(read_export, spark, store_dir, file_format=file_format)
    exports = dict(zip(tables, run_concurrently(spark, read_table, tables)))

    feed_paths = {}
    if file_format == "parquet":
        source_paths = Store.open(spark, store_dir).paths
        feed_paths = {feed.name: source_paths[feed.name] for feed in FEED_TABLES}
    loaded_store = publish_store(
        resolve_output_folder(spark, output_dir, "store"),
        Store(spark, feed_paths, typed=True),
        {
            table.name: parse_date_columns(raw_df, table)
            for table, raw_df in exports.items()
        },
    )
    profiles = (
        _profile_table(table, raw_df, loaded_store.table(table))
        for table, raw_df in exports.items()
    )
    return union_all(profiles)


def range_violations(spark: SparkSession, store_dir: str) -> DataFrame:
    """Find stored or submitted product values that fail the entry form's validation rules."""
    return quality.range_violations(Store.open(spark, store_dir))


def key_violations(
    spark: SparkSession, store_dir: str, with_inserts: bool = True
) -> DataFrame:
    """Check key, unique and required-column constraints, including submitted inserts by default."""
    find_violations = (
        quality.bulk_load_violations if with_inserts else quality.key_violations
    )
    return find_violations(Store.open(spark, store_dir))


def orphan_references(spark: SparkSession, store_dir: str) -> DataFrame:
    """Find foreign keys with no matching parent row."""
    return quality.orphan_references(Store.open(spark, store_dir))


def repair_orders(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a store with cleaned orders and lines, and list every repaired or quarantined row.

    Quarantined rows are kept in full, with a reason, in its `quarantined_*` tables. Nothing is
    published unless all rows are accounted for and every line has a matching order and product.
    """
    store = Store.open(spark, store_dir)
    folder = resolve_output_folder(spark, output_dir, "clean_orders")
    lineage = {
        "job": repair_orders.__name__,
        "inputs": store.fingerprint([*QUARANTINE_TABLES, PRODUCTS]),
    }
    if not is_published(spark, folder, lineage):
        with scratch_scope():
            repair_results = repairs.repair_orders(store)
            new_rows_by_table = {
                ORDER_REPAIRS.name: union_all(
                    result.touched() for result in repair_results
                )
            }
            for result in repair_results:
                new_rows_by_table[result.table.name] = result.clean()
                new_rows_by_table[QUARANTINE_TABLES[result.table].name] = (
                    result.quarantined()
                )
            validate_repair = partial(repairs.check_repair, store)
            publish_store(
                folder,
                store.without(*QUARANTINE_TABLES),
                new_rows_by_table,
                lineage,
                validate_repair,
            )
    return Store.open(spark, folder).table(ORDER_REPAIRS)


def _profile_table(table: Table, raw_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Return row, null and parse error counts for each column of the loaded table."""
    null_counts = (count_if(isnull(name)).alias(name) for name in table.columns)
    counts_df = loaded_df.agg(count("*").alias("row_count"), *null_counts)

    def count_parse_errors(name: str) -> Column:
        raw_null_count = raw_df.agg(count_if(isnull(name))).scalar()
        return when(col("column_name") == name, col("null_count") - raw_null_count)

    parse_error_count = coalesce(
        *map(count_parse_errors, table.text_dates), lit(0).cast("long")
    )
    return counts_df.unpivot("row_count", None, "column_name", "null_count").select(
        lit(table.name).alias("table_name"),
        "column_name",
        "row_count",
        "null_count",
        parse_error_count.alias("unreadable_count"),
    )
