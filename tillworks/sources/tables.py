"""Parquet tables with atomic overwrite, append and upsert operations."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from tillworks.functions.columns import is_true
from tillworks.functions.dates import format_year_month
from tillworks.functions.frames import union_all
from tillworks.scaling.joins import skew_join
from tillworks.sources.files import Location
from tillworks.sources.releases import ReleaseManifests
from tillworks.sources.scratch import materialize

MONTH_COLUMN = "month"
UNDATED_PARTITION = "undated"
BUCKET_COLUMN = "bucket"

# A segment larger than this is split into hash buckets of about this size. The bucket count is
# capped to limit the number of paths a reader must list; beyond the cap, buckets grow instead.
BUCKET_BYTES = 16 << 20
MAX_BUCKETS = 1 << 16

# The newest segments are compacted once this many are of comparable size.
PARTS_PER_MERGE = 8

_TOMBSTONE_COLUMN = "is_removed"


class _Segment(NamedTuple):
    """The files produced by one write. `buckets` is a power of two."""

    name: str
    size: int
    buckets: int


class StoredTable:
    """A merge-on-read table in `folder`, published through `ReleaseManifests`.

    An upsert writes only the changed rows; `read` merges them with earlier segments. Each write
    can record a `position`, such as a batch ID, which is committed atomically with the rows.
    A write at or before the committed position is skipped, making retries idempotent.
    Compaction is size-tiered: small segments are merged with each other, and with a large one only
    once their combined size is comparable to it.

    `key` names the columns that identify a row in upserts. With `by_month_of`, files are
    partitioned by the month of that column. With `found_by`, large writes are hash-bucketed by
    those columns. Readers can omit all three, as they are stored in the manifest.

    Set `wide` for rows that cost more to shuffle than to store. They are compressed with zstd and
    written without rebalancing, so a month partition gets a file from each task with rows for it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        by_month_of: str | None = None,
        found_by: Sequence[str] = (),
        wide: bool = False,
    ):
        if by_month_of and found_by:
            raise ValueError("a table is partitioned by month or by hash, not by both")
        self._spark = spark
        self._wide = wide
        self._releases = ReleaseManifests(spark, folder)
        self._blank = {
            "key": list(key),
            "by_month_of": by_month_of,
            "found_by": list(found_by),
            "position": None,
            "parts": [],
        }

    @property
    def _state(self) -> dict:
        return self._releases.current or self._blank

    @property
    def _parts(self) -> list[_Segment]:
        return [_Segment(*part) for part in self._state["parts"]]

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._state["schema"])

    @property
    def key(self) -> list[str]:
        return self._state["key"]

    @property
    def position(self) -> int | None:
        """The last committed position, or None if no write has recorded one."""
        return self._state["position"]

    def exists(self) -> bool:
        return self._releases.current is not None

    def has_reached(self, position: int | None) -> bool:
        return None not in (position, self.position) and self.position >= position

    def read(
        self, months: Sequence[str] | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot of the table.

        `months` (yyyy-MM, or 'undated') selects the partitions to read. `matching` filters the rows
        with a semi join on all of its columns, whose values an upsert must never change.
        If those include the table's `found_by` columns, only the matching buckets are read.
        """
        if not self.exists():
            raise FileNotFoundError(
                f"no table has been published in {self._releases.folder}"
            )
        if months is not None and not self._state["by_month_of"]:
            raise ValueError("the table is not partitioned by month")
        buckets = self._buckets_of(matching)

        def scan(parts: list[_Segment]) -> DataFrame:
            df = self._scan(parts, months, buckets)
            if matching is not None:
                df = skew_join(df, matching, matching.columns, "left_semi")
            return df

        parts = self._parts
        if not self.key or len(parts) < 2:
            return scan(parts).select(self._schema.names)
        changes_df = scan(parts[1:])
        unchanged_df = skew_join(scan(parts[:1]), changes_df, self.key, "left_anti")
        latest_df = self._newest(changes_df).filter(~is_true(_TOMBSTONE_COLUMN))
        return unchanged_df.unionByName(latest_df).select(self._schema.names)

    def summed_with(self, increments_df: DataFrame) -> DataFrame:
        """Return per-key totals of `increments_df` and matching stored rows, ready to upsert."""
        df = increments_df
        if self._parts:
            df = materialize(increments_df)
            months = None
            if date_column := self._state["by_month_of"]:
                months = [
                    month
                    for (month,) in df.select(_month_partition(date_column))
                    .distinct()
                    .collect()
                ]
            df = df.unionByName(
                self.read(months, df.select(self.key)).select(df.columns)
            )
        sums = (F.sum(name).alias(name) for name in df.columns if name not in self.key)
        return df.groupBy(*self.key).agg(*sums)

    def create(self, df: DataFrame) -> None:
        """Create the table from `df` if it does not exist."""
        if not self.exists():
            self.replace(df)

    def create_empty(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._publish(None, [], schema=schema.toNullable().jsonValue())

    def replace(self, df: DataFrame, position: int | None = None) -> None:
        """Overwrite the table with `df`."""
        if not self.has_reached(position):
            schema = df.schema.toNullable().jsonValue()
            self._publish(position, [self._write(df)], schema=schema)

    def append(self, df: DataFrame, position: int | None = None) -> None:
        """Append `df` to a table that has no key."""
        if self.key:
            raise ValueError("a table with a key takes upserts, not appends")
        if not self.exists():
            self.replace(df, position)
        elif not self.has_reached(position):
            self._add(df, position)

    def upsert(
        self,
        df: DataFrame,
        position: int | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert `df`, which must have one row per key.

        Stored rows passed as `replacing` are deleted unless their key appears in `df`.
        """
        if not self.key:
            raise ValueError("only a table with a key takes upserts")
        if not self._parts:
            self.replace(df, position)
        elif not self.has_reached(position):
            changes_df = df.withColumn(_TOMBSTONE_COLUMN, lit(False))
            if replacing is not None:
                changes_df = materialize(changes_df)
                deleted_df = skew_join(replacing, changes_df, self.key, "left_anti")
                changes_df = changes_df.unionByName(
                    deleted_df.withColumn(_TOMBSTONE_COLUMN, lit(True))
                )
            self._add(changes_df, position)

    def compact(self) -> None:
        """Rewrite the current snapshot as a single segment."""
        self.replace(self.read())

    def _add(self, df: DataFrame, position: int | None) -> None:
        self._publish(position, [*self._parts, self._write(df)])
        older_parts = self._parts[:-1]
        candidates = self._parts[-1:]
        while older_parts and older_parts[-1].size <= 2 * sum(
            part.size for part in candidates
        ):
            candidates.insert(0, older_parts.pop())
        if len(candidates) < PARTS_PER_MERGE:
            return
        if older_parts:
            merged_df = (
                self._newest(self._scan(candidates))
                if self.key
                else self._scan(candidates)
            )
            self._publish(None, [*older_parts, self._write(merged_df.drop("_layer"))])
        else:
            self.compact()

    def _publish(
        self, position: int | None, parts: list[_Segment], **updates: object
    ) -> None:
        new_position = self.position if position is None else position
        self._releases.publish(
            self._state | updates | {"position": new_position, "parts": parts}
        )

    def _write(self, df: DataFrame, buckets: int = 1) -> _Segment:
        name = self._releases.new_part()
        path = self._releases.path(name)
        partition_cols = {}
        if date_column := self._state["by_month_of"]:
            partition_cols = {MONTH_COLUMN: _month_partition(date_column)}
        elif buckets > 1:
            partition_cols = {BUCKET_COLUMN: self._bucket(df.schema, buckets)}
        output_df = df.withColumns(partition_cols) if partition_cols else df
        if BUCKET_COLUMN in partition_cols and self._state["found_by"] == self.key:
            # A unique key has no skew, so buckets are similar in size and each gets one task.
            output_df = output_df.repartitionById(
                buckets, col(BUCKET_COLUMN).cast("int")
            )
        elif partition_cols and not self._wide:
            # Rebalancing avoids small files while still splitting large partitions across tasks.
            output_df = output_df.hint("rebalance", *partition_cols)
        codec = "zstd" if self._wide else None
        output_df.write.parquet(
            path, partitionBy=list(partition_cols) or None, compression=codec
        )

        size = Location(self._spark, path).size()
        if self._state["found_by"] and buckets == 1 and size > BUCKET_BYTES:
            target_buckets = min(1 << (size // BUCKET_BYTES).bit_length(), MAX_BUCKETS)
            return self._write(
                self._spark.read.schema(df.schema).parquet(path), target_buckets
            )
        return _Segment(name, size, buckets)

    def _bucket(self, schema: StructType, buckets: int) -> Column:
        hash_cols = (
            col(name).cast(schema[name].dataType) for name in self._state["found_by"]
        )
        return pmod(xxhash64(*hash_cols), lit(buckets))

    def _buckets_of(self, matching: DataFrame | None) -> list[int] | None:
        """Return the bucket IDs of `matching` at the highest bucket count, or None to scan all."""
        max_buckets = max((part.buckets for part in self._parts), default=1)
        if (
            matching is None
            or max_buckets == 1
            or {*self._state["found_by"]} - {*matching.columns}
        ):
            return None
        bucket_ids_df = matching.select(
            self._bucket(self._schema, max_buckets)
        ).distinct()
        return [bucket for (bucket,) in bucket_ids_df.collect()]

    def _scan(
        self,
        parts: list[_Segment],
        months: Sequence[str] | None = None,
        buckets: list[int] | None = None,
    ) -> DataFrame:
        """Read the rows and tombstones in `parts`, tagged with their segment index as `_layer`."""
        file_schema = StructType(list(self._schema)).add(_TOMBSTONE_COLUMN, "boolean")
        partitioned_schema = (
            StructType(list(file_schema))
            .add(MONTH_COLUMN, "string")
            .add(BUCKET_COLUMN, "long")
        )
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name) for field in file_schema
        )
        part_dfs = []
        for index, part in enumerate(parts):
            paths = [self._releases.path(part.name)]
            if buckets is not None and part.buckets > 1:
                bucket_paths = {
                    f"{paths[0]}/{BUCKET_COLUMN}={bucket % part.buckets}"
                    for bucket in buckets
                }
                paths = [
                    path
                    for path in sorted(bucket_paths)
                    if Location(self._spark, path).exists()
                ]
            if paths:
                is_partitioned = self._state["by_month_of"] or part.buckets > 1
                schema = partitioned_schema if is_partitioned else file_schema
                df = self._spark.read.schema(schema).parquet(*paths)
                df = (
                    df
                    if months is None
                    else df.filter(col(MONTH_COLUMN).isin(list(months)))
                )
                part_dfs.append(
                    df.select(*file_schema.names, lit(index).alias("_layer"))
                )
        if not part_dfs:
            return (
                self._spark.range(0).select(*null_cols, lit(0).alias("_layer")).limit(0)
            )
        return union_all(part_dfs)

    def _newest(self, df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.key).orderBy(desc("_layer"))
        ranked_df = df.withColumn("_age", row_number().over(newest_first))
        return ranked_df.filter(col("_age") == 1).drop("_age")


def publish_table(
    df: DataFrame, folder: str, by_month_of: str | None = None, wide: bool = False
) -> DataFrame:
    """Overwrite the table in `folder` with `df` and return the stored rows."""
    table = StoredTable(df.sparkSession, folder, by_month_of=by_month_of, wide=wide)
    table.replace(df)
    return table.read()


def get_or_create_keyed_table(df: DataFrame, folder: str, key: str) -> StoredTable:
    """Open the table in `folder`, or create it from `df`, bucketed by `key` for fast lookups."""
    table = StoredTable(df.sparkSession, folder, key=[key], found_by=[key])
    table.create(df)
    return table


def _month_partition(date_column: str) -> Column:
    return coalesce(format_year_month(date_column), lit(UNDATED_PARTITION))
