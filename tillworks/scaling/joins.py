"""Skew-resistant joins, aggregations and sorts that limit the number of rows per task."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Summary rows hold only a few numbers, so this many fit in a few megabytes.
MAX_BROADCAST_ROWS = 100_000

# Sorting or grouping this many narrow rows takes about 100 MB per task.
ROWS_PER_TASK = 1_000_000

# Hot keys are salted into buckets, with several buckets per task to even out task sizes. They are
# detected by sampling, which affects only partitioning and never the result.
SALT_BUCKETS_PER_TASK = 8
SAMPLES_PER_SALT_BUCKET = 100


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup` with null-safe equality so Spark can always split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. A plain two-table join
    qualifies, but not one that joins rows to their own aggregate or is then grouped by the join
    key. A null-safe join partitions on derived expressions, so it qualifies in those cases too.

    If every row has a match, prefer a left join: it prevents Spark from broadcasting `rows`, whose
    size it underestimates after an explode.
    """
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(lookup_keys[key])) for key in keys]
    return rows.join(lookup.withColumnsRenamed(lookup_keys), condition, how).drop(
        *lookup_keys.values()
    )


def broadcast_if_small(summary: DataFrame, at_most: int) -> DataFrame:
    """Broadcast a narrow summary if its row count bound `at_most` is within MAX_BROADCAST_ROWS."""
    return broadcast(summary) if at_most <= MAX_BROADCAST_ROWS else summary


def balanced_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner", *, by: str
) -> DataFrame:
    """Run an inner, left, semi or anti join, limiting each task to roughly ROWS_PER_TASK rows.

    AQE splits a hot key only once it reaches hundreds of compressed megabytes, which expand to
    gigabytes in a task that sorts and then groups them. This join instead salts hot keys by
    hashing column `by` and replicates the matching lookup rows to each salt bucket. Both inputs
    are counted eagerly, so they should be cheap to read.
    """
    row_count = rows.count()
    if row_count <= ROWS_PER_TASK:
        return rows.join(lookup, key, how)
    lookup_count = lookup.count()
    if lookup_count <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key, how)

    num_buckets = _salt_bucket_count(key, hot_keys(rows, key))
    join_keys = [key, "_piece"]
    num_tasks = required_task_count(rows.sparkSession, row_count + lookup_count)
    salted = rows.withColumn("_piece", pmod(xxhash64(by), num_buckets).cast("int"))
    replicated = lookup.withColumn("_piece", explode(sequence(lit(0), num_buckets - 1)))
    build_side = replicated.repartition(num_tasks, *join_keys).hint("shuffle_hash")
    return (
        salted.repartition(num_tasks, *join_keys)
        .join(build_side, join_keys, how)
        .drop("_piece")
    )


class BalancedGroups:
    """Aggregation by a non-null `key` that limits each task to roughly ROWS_PER_TASK rows.

    A plain aggregation sizes tasks by compressed bytes, so one task can hold millions of small
    groups. This class repartitions the rows first and pre-aggregates only hot keys.
    `reference_df` is counted and sampled eagerly. It affects only load balancing, so it can be any
    cheap DataFrame with a similar key distribution to the input. Its row count is multiplied by
    `weight`, which gives smaller tasks to aggregations with nearly as many groups as rows.
    """

    def __init__(self, reference_df: DataFrame, key: str, weight: int = 1):
        count = reference_df.count() * weight
        self._key = key
        self._tasks = (
            required_task_count(reference_df.sparkSession, count)
            if count > ROWS_PER_TASK
            else None
        )
        self._hot = (
            list(hot_keys(reference_df.filter(isnotnull(key)), key))
            if self._tasks
            else []
        )

    def totals(
        self, rows: DataFrame, **aggregations: Callable[[str], Column]
    ) -> DataFrame:
        """Return one row per key, aggregating each named column.

        Each aggregate function must also be valid over its own partial results, like sum and max.
        """
        key = col(self._key)
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in aggregations.items()
        ]

        def aggregate(df: DataFrame) -> DataFrame:
            return df.groupBy(key).agg(*agg_exprs) if agg_exprs else df.distinct()

        rows = rows.filter(isnotnull(key)).select(key, *aggregations)
        if self._hot:
            is_hot = key.isin(self._hot)
            rows = rows.filter(~is_hot).unionByName(aggregate(rows.filter(is_hot)))
        return aggregate(self._dealt(rows))

    def subtotals(
        self, rows: DataFrame, *subkeys: str, **aggregations: Callable[[str], Column]
    ) -> DataFrame:
        """Return partial aggregates grouped by the key and `subkeys`, partitioned by the key.

        Unlike `totals`, this reads `rows` only once, so it suits expensive inputs. Hot keys get
        partial aggregates per input partition; all other keys are fully aggregated.
        """
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in aggregations.items()
        ]
        rows = rows.filter(isnotnull(self._key)).select(
            self._key, *subkeys, *aggregations
        )
        if not self._hot:
            return self._dealt(rows).groupBy(self._key, *subkeys).agg(*agg_exprs)
        salt = when(col(self._key).isin(self._hot), spark_partition_id())
        salted = self._dealt(rows.withColumn("_piece", salt), "_piece")
        partials = salted.groupBy(self._key, "_piece", *subkeys).agg(*agg_exprs)
        return self._dealt(partials.drop("_piece"))

    def join(self, totals: DataFrame, rows: DataFrame) -> DataFrame:
        """Join `rows` to `totals`, reusing its partitioning to avoid a sort or broadcast."""
        if self._tasks:
            totals = totals.hint("shuffle_hash")
            rows = rows.repartition(self._tasks, self._key)
        return totals.join(rows, self._key)

    def _dealt(self, rows: DataFrame, *extra_keys: str) -> DataFrame:
        return (
            rows.repartition(self._tasks, self._key, *extra_keys)
            if self._tasks
            else rows
        )


def balanced_sort(rows: DataFrame, *order_by: Column | str, at_most: int) -> DataFrame:
    """Sort up to `at_most` rows, limiting each task to roughly ROWS_PER_TASK rows."""
    if at_most > ROWS_PER_TASK:
        rows = rows.repartitionByRange(
            required_task_count(rows.sparkSession, at_most), *order_by
        )
    return rows.orderBy(*order_by)


def required_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to use every core and stay within ROWS_PER_TASK."""
    return max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )


def hot_keys(rows: DataFrame, key: str) -> dict[object, float]:
    """Return the estimated salt bucket count for each value of `key` that needs more than one."""
    fraction = min(SAMPLES_PER_SALT_BUCKET * SALT_BUCKETS_PER_TASK / ROWS_PER_TASK, 1.0)
    num_buckets = F.count("*") * (SALT_BUCKETS_PER_TASK / ROWS_PER_TASK / fraction)
    estimates = (
        rows.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(num_buckets.alias("pieces"))
    )
    return dict(estimates.filter(col("pieces") > 1).collect())


def _salt_bucket_count(key: str, bucket_estimates: dict[object, float]) -> Column:
    """Return each key's salt bucket count, rounded up to a power of two to limit `isin` checks."""
    values_by_bucket_count = defaultdict(list)
    for value, num_buckets in bucket_estimates.items():
        values_by_bucket_count[1 << math.ceil(math.log2(num_buckets))].append(value)
    count = lit(1)
    for num_buckets, values in sorted(values_by_bucket_count.items()):
        is_match = col(key).isin([value for value in values if value is not None])
        count = when(
            is_match | (isnull(key) & lit(None in values)), num_buckets
        ).otherwise(count)
    return count
