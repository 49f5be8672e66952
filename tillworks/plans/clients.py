"""Client analytics jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import clients, estimates
from tillworks.sources.scratch import resolve_output_folder
from tillworks.sources.store import Store
from tillworks.sources.tables import publish_table


def client_rfm_scores(
    spark: SparkSession, store_dir: str, as_of: date | None = None
) -> DataFrame:
    """Score clients by recency, frequency and monetary value (RFM)."""
    return clients.client_rfm_scores(
        Store.open(spark, store_dir), as_of or date.today()
    )


def client_cohort_retention(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compute monthly retention for client cohorts grouped by first purchase month."""
    return clients.client_cohort_retention(Store.open(spark, store_dir))


def client_segment_migration(
    spark: SparkSession, store_dir: str, year: int | None = None
) -> DataFrame:
    """Count clients whose spend tier rose, fell or stayed the same year over year."""
    return clients.client_segment_migration(
        Store.open(spark, store_dir), year or date.today().year
    )


def approx_distinct_buyers(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly buyer sketches per category, and use them to estimate buyers per period."""
    sketches_df = estimates.monthly_buyer_sketches(Store.open(spark, store_dir))
    published_df = publish_table(
        sketches_df, resolve_output_folder(spark, output_dir, "buyer_sketches")
    )
    return estimates.approx_distinct_buyers(published_df)


def approx_category_buyer_overlap(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimate how many buyers each pair of categories has in common."""
    return estimates.approx_category_buyer_overlap(Store.open(spark, store_dir))
