"""Streaming jobs for submitted catalog changes, which may be late, out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.product_rules import (
    DELETE,
    INSERT,
    LOW_STOCK_THRESHOLD,
    change_rejection_reason,
    invalid_columns,
)
from tillworks.operators.changes import decisive_changes, merge_changes
from tillworks.operators.inventory import (
    stock_drops,
    stock_readings,
    with_previous_stock,
)
from tillworks.scaling.joins import skew_join
from tillworks.sources.scratch import materialize
from tillworks.sources.tables import StoredTable, get_or_create_keyed_table
from tillworks.streaming.runner import start

VALID_TABLE = "valid"
QUARANTINE_TABLE = "quarantine"
CATALOG_TABLE = "catalog"
ALERTS_TABLE = "alerts"


def validate_changes(
    changes_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate changes and append each to `valid` or, with its `faults`, to `quarantine`."""
    spark = changes_df.sparkSession
    validated_df = changes_df.dropDuplicates(["seq"]).withColumn(
        "faults", invalid_columns()
    )
    valid_table = StoredTable(spark, f"{folder}/{VALID_TABLE}")
    valid_table.create_empty(changes_df.schema)
    quarantine_table = StoredTable(spark, f"{folder}/{QUARANTINE_TABLE}")
    quarantine_table.create_empty(validated_df.schema)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_table.append(
            batch_df.filter(col("faults") == "").drop("faults"), batch_id
        )
        quarantine_table.append(batch_df.filter(col("faults") != ""), batch_id)

    return start(validated_df, folder, route_batch, every)


def maintain_catalog(
    changes_df: DataFrame, products: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the `catalog` table as `products` merged with all changes received so far.

    A late change can affect whether subsequent ones are accepted. Only an article's
    `decisive_changes` determine its state, so those are stored and re-merged with each batch.
    The exception is a late delete, which also needs the previously rejected inserts that follow
    it, so inserts are stored separately for replay.
    """
    spark = changes_df.sparkSession
    initial_catalog = get_or_create_keyed_table(
        products, f"{folder}/opening_catalog", "article"
    )
    seed_df = products.withColumn("last_seq", lit(None).cast("long"))
    catalog = get_or_create_keyed_table(seed_df, f"{folder}/{CATALOG_TABLE}", "article")
    inserts = StoredTable(spark, f"{folder}/inserts", found_by=["article"])
    inserts.create_empty(changes_df.schema)
    key = ["article", "change_type"]
    decisive_table = StoredTable(
        spark, f"{folder}/decisive_changes", key, found_by=["article"]
    )
    decisive_table.create_empty(changes_df.schema)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys_df = batch_df.select("article").distinct()
        change_type = col("change_type")
        replayed_inserts_df = _read_from_min_seq(
            inserts, batch_df.filter(change_type == DELETE)
        )
        candidates_df = batch_df.unionByName(
            decisive_table.read(matching=batch_keys_df)
        ).unionByName(replayed_inserts_df)
        decisive_df = materialize(decisive_changes(candidates_df))
        merged_df = merge_changes(
            initial_catalog.read(matching=batch_keys_df), decisive_df
        ).products()
        catalog.upsert(
            merged_df, batch_id, replacing=catalog.read(matching=batch_keys_df)
        )
        decisive_table.upsert(decisive_df, batch_id)
        inserts.append(batch_df.filter(change_type == INSERT), batch_id)

    return start(
        changes_df.filter(change_rejection_reason().isNull()),
        folder,
        merge_batch,
        every,
    )


def maintain_low_stock_alerts(
    changes_df: DataFrame,
    products: DataFrame,
    folder: str,
    threshold: int = LOW_STOCK_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `alerts` table, with a row each time an article's stock drops below `threshold`.

    A late reading can add, update or retract alerts for its article. Each reading is stored with
    the previous stock level, so an article is recomputed only from its minimum seq in the batch.
    """
    spark = changes_df.sparkSession
    stock_df = products.select("article", "stock").dropna()
    latest_stock = get_or_create_keyed_table(stock_df, f"{folder}/stocks", "article")
    readings = StoredTable(
        spark, f"{folder}/readings", key=["seq"], found_by=["article"]
    )
    alerts = StoredTable(spark, f"{folder}/{ALERTS_TABLE}", key=["seq"])
    for table in (readings, alerts):
        table.create_empty(
            "seq long, article string, previous_stock long, stock long, action_time timestamp_ntz"
        )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        stale_df = materialize(_read_from_min_seq(readings, batch_df))
        # Opening stock is the level before an article's first stale reading, or else its latest.
        opening_stock_df = (
            stale_df.select("article", "seq", col("previous_stock").alias("stock"))
            .unionByName(
                latest_stock.read(matching=batch_df.select("article")),
                allowMissingColumns=True,
            )
            .groupBy("article")
            .agg(min_by("stock", struct(isnull("seq"), "seq")).alias("stock"))
        )
        replay_df = batch_df.unionByName(stale_df.drop("previous_stock"))
        recomputed_df = materialize(with_previous_stock(opening_stock_df, replay_df))
        # This write order ensures a retried batch sees the same opening stock wherever it failed.
        alerts.upsert(
            stock_drops(recomputed_df, threshold),
            batch_id,
            stock_drops(stale_df, threshold),
        )
        readings.upsert(recomputed_df, batch_id)
        closing_stock_df = recomputed_df.groupBy("article").agg(
            max_by("stock", "seq").alias("stock")
        )
        latest_stock.upsert(closing_stock_df, batch_id)

    return start(stock_readings(changes_df), folder, update_alerts, every)


def _read_from_min_seq(table: StoredTable, batch_df: DataFrame) -> DataFrame:
    """Read the stored rows of each article in `batch_df` at or after its minimum batch seq."""
    min_seqs_df = batch_df.groupBy("article").agg(F.min("seq").alias("first_seq"))
    # A literal bound is pushed down to the scan, which skips the files of earlier batches.
    (min_seq,) = batch_df.agg(F.min("seq")).first()
    recent_df = table.read(matching=min_seqs_df.select("article")).filter(
        col("seq") >= lit(min_seq)
    )
    return (
        skew_join(recent_df, min_seqs_df, ["article"])
        .filter("seq >= first_seq")
        .drop("first_seq")
    )
