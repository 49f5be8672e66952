"""Helpers for reading a table's files as a stream and processing streams in micro-batches."""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.frames import union_all
from tillworks.session import session_settings
from tillworks.sources.schema import Table
from tillworks.sources.scratch import materialize, scratch_scope
from tillworks.sources.store import Store

MAX_BYTES_PER_BATCH = 8 << 30

# Each key is salted across this many buckets for partial deduplication before the final pass.
NUM_SALT_BUCKETS = 64

# State is never evicted, so it is kept on disk in RocksDB and each batch uploads only a changelog.
# Values already set on the session take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


def read_stream(
    store: Store, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the table's existing and newly arriving Parquet files with its declared schema."""
    reader = store.spark.readStream.schema(table.schema(store.typed))
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def to_glob_pattern(path: str) -> str:
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        folder, _, name = path.rpartition("/")
        return f"{folder}/{{{name}}}"

    streams = (
        reader.parquet(to_glob_pattern(path)) for path in store.paths[table.name]
    )
    return union_all(streams)


def deduplicate_stream(
    stream_df: DataFrame, key: Sequence[str], row_id: str
) -> DataFrame:
    """Return the distinct `key` values, to work around streaming's lack of distinct counts."""
    salted_df = stream_df.select(
        *key, pmod(xxhash64(row_id), lit(NUM_SALT_BUCKETS)).alias("salt")
    )
    return salted_df.dropDuplicates().drop("salt").dropDuplicates()


def start(
    stream_df: DataFrame,
    folder: str,
    on_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `on_batch(df, batch_id)` with each batch's new or updated rows.

    `every` is the trigger interval, such as '1 minute'. Without it, the query processes all
    available data and stops. Spark may replay the last batch after a restart, so `on_batch` must
    pass the batch ID as the position of each write to stay idempotent.
    """
    spark = stream_df.sparkSession

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing commits the stream's state exactly once however often the batch is reused,
        # and moves the rows to the caller's session, where adaptive query execution is enabled.
        with scratch_scope():
            on_batch(materialize(batch_df, spark), batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    settings = {
        name: spark.conf.get(name, value)
        for name, value in STATE_STORE_SETTINGS.items()
    }
    with _QUERY_START_LOCK, session_settings(spark, settings):
        return writer.start()
