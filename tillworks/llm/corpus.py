"""Helpers to read, join and sample a corpus without unnecessary shuffles of document text."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    row_number,
    xxhash64,
)

from tillworks.scaling.joins import skew_join
from tillworks.session import shuffle_partitions
from tillworks.sources.scratch import materialize

# A hash table of this many ids, each with one or two numeric values, takes tens of megabytes.
MAX_BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table. Repartition single-file input, which may not be splittable."""
    docs = read_table(spark, corpus_dir, "documents")
    if len(docs.inputFiles()) != 1:
        return docs
    num_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return docs.repartition(num_partitions, "doc_id")


def join_by_id(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join a narrow `lookup` table to documents on `doc_id`, using null-safe equality.

    The lookup table is counted first and broadcast if small, to avoid shuffling document text.
    """
    lookup = materialize(lookup)
    can_broadcast = lookup.count() <= MAX_BROADCAST_IDS
    return skew_join(
        docs, broadcast(lookup) if can_broadcast else lookup, ["doc_id"], how
    )


def sample_per_group(df: DataFrame, group: str, sample_size: int) -> DataFrame:
    """Return the `sample_size` distinct rows per group with the lowest hash, added as `draw`.

    Rows with high hashes are filtered out first, so a large group is never sent to a single task.
    """
    hashed = materialize(df.distinct().withColumn("draw", xxhash64(*df.columns)))
    expected_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    rank = row_number().over(Window.partitionBy(group).orderBy("draw"))
    return (
        skew_join(hashed, hashed.groupBy(group).count(), [group], "left")
        .filter(expected_rank <= sample_size + 10 * sample_size**0.5 + 50)
        .withColumn("place", rank)
        .filter(col("place") <= sample_size)
        .select(hashed.columns)
    )


def cv_fold(num_folds: int) -> Column:
    """Assign a cross-validation fold: the CRC-32 of `doc_id` as a string, modulo `num_folds`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def text_or_empty() -> Column:
    return coalesce("text", lit(""))
