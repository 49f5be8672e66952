"""End-of-day job: merge pending catalog changes, check referential integrity and export reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillworks.functions.columns import coalesce_zero
from tillworks.functions.frames import union_all
from tillworks.functions.money import AMOUNT_TYPE
from tillworks.operators.quality import orphan_references
from tillworks.plans.changes import apply_product_changes
from tillworks.plans.reports import HEADINGS, report_batch_export
from tillworks.sources import schema
from tillworks.sources.exports import ReportRunExports
from tillworks.sources.releases import ReleaseManifests
from tillworks.sources.scratch import resolve_output_folder
from tillworks.sources.store import Store, is_published

# Column summed for each report's control total. Reports not listed here use revenue.
CONTROL_COLUMNS = {
    "products_without_sales": "price",
    "discount_above_average": "excess",
    "low_stock": "recent_units",
}


def store_day_close(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    changes_path: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Merge the pending changes, check foreign keys and export all reports from the new catalog.

    All outputs are staged in one new folder under `output_dir`, then published atomically as the
    new store. Returns the row count and control total of each published output.
    `run_time` defaults to now. Rerunning a completed close returns the existing result, or raises
    FileExistsError if the inputs or the run date differ.
    """
    folder = resolve_output_folder(spark, output_dir, "day_close")
    close_time = run_time or datetime.now()
    store = Store.open(spark, store_dir).with_path(schema.PRODUCT_CHANGES, changes_path)
    input_fingerprint = store.fingerprint([*store.own_tables(), schema.PRODUCT_CHANGES])
    lineage = {
        "close": (run_time or close_time.date()).isoformat(),
        "inputs": input_fingerprint,
    }

    if not is_published(spark, folder, lineage):
        releases = ReleaseManifests(spark, folder)
        part = releases.new_part()
        staging_dir = releases.path(part)
        apply_product_changes(spark, store_dir, staging_dir, changes_path)
        merged_store = Store.open(spark, staging_dir)
        orphans_path = f"{staging_dir}/{schema.ORPHAN_REFERENCES.name}"
        orphan_references(merged_store).write.parquet(orphans_path)
        report_batch_export(spark, staging_dir, staging_dir, close_time)
        final_store = merged_store.with_path(schema.ORPHAN_REFERENCES, orphans_path)
        releases.publish(
            final_store.manifest(lineage)
            | {"exports": part, "run_time": close_time.isoformat()}
        )
    return _build_summary(spark, folder)


def _build_summary(spark: SparkSession, folder: str) -> DataFrame:
    def summarize_output(
        output_name: str, df: DataFrame, control_column: str | None = None
    ) -> DataFrame:
        control_total = (
            coalesce_zero(F.sum(col(control_column).cast(AMOUNT_TYPE)))
            if control_column
            else lit(None)
        )
        return df.agg(
            lit(output_name).alias("output"),
            count("*").alias("row_count"),
            control_total.cast(AMOUNT_TYPE).alias("control_total"),
        )

    releases = ReleaseManifests(spark, folder)
    store = Store.open(spark, folder)
    run_time = datetime.fromisoformat(releases.current["run_time"])
    run = ReportRunExports(spark, releases.path(releases.current["exports"]), run_time)
    table_summaries = [
        summarize_output("products", store.products, "price"),
        summarize_output("product_logs", store.product_logs),
        summarize_output(
            "rejected_product_changes", store.table(schema.REJECTED_CHANGES)
        ),
        summarize_output("orphan_references", store.table(schema.ORPHAN_REFERENCES)),
    ]
    report_summaries = [
        summarize_output(
            name, run.read(name, headings), CONTROL_COLUMNS.get(name, "revenue")
        )
        for name, headings in HEADINGS.items()
    ]
    return union_all(table_summaries + report_summaries)
