"""The `Store`, which exposes one shop's tables as DataFrames for the operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    xxhash64,
)

from tillworks.functions.dates import parse_date
from tillworks.session import run_concurrently
from tillworks.sources import schema
from tillworks.sources.files import Location
from tillworks.sources.releases import ReleaseManifests
from tillworks.sources.schema import Table


def _table_property(table: Table) -> property:
    return property(lambda store: store.table(table), doc=f"The `{table.name}` table.")


@dataclass(frozen=True)
class Store:
    """Named tables, backed by Parquet `paths` (read with the declared schemas) or by `frames`.

    `typed` indicates that the files store order dates as dates rather than strings.
    """

    spark: SparkSession
    paths: Mapping[str, Sequence[str]] = field(default_factory=dict)
    frames: Mapping[str, DataFrame] = field(default_factory=dict)
    typed: bool = False

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Store":
        """Open a folder containing `<table>.parquet` exports or a published store."""
        releases = ReleaseManifests(spark, folder)
        manifest = releases.current or {"tables": {}, "typed": False}
        parts = {name: [f"{name}.parquet"] for name in schema.TABLES} | manifest[
            "tables"
        ]
        paths = {name: [releases.path(part) for part in parts[name]] for name in parts}
        return cls(spark, paths, typed=manifest["typed"])

    def with_tables(self, **frames: DataFrame) -> "Store":
        """Return a copy of this store with the named tables replaced."""
        if unknown := frames.keys() - schema.TABLES.keys():
            raise ValueError(f"unknown tables: {', '.join(sorted(unknown))}")
        return replace(self, frames={**self.frames, **frames})

    def with_path(self, table: Table, path: str | None) -> "Store":
        """Return a copy that reads `table` from `path`, or this store if `path` is None."""
        if path is None:
            return self
        return replace(
            self, paths={**self.paths, table.name: [str(Location(self.spark, path))]}
        )

    def without(self, *tables: Table) -> "Store":
        """Return a copy without the paths of `tables` or of the publishing job's report tables."""
        names = schema.TABLES.keys() - {table.name for table in tables}
        return replace(
            self, paths={name: self.paths[name] for name in self.paths if name in names}
        )

    def manifest(self, origin: object = None) -> dict:
        """Build the manifest that `open` loads this store from. `origin` records its lineage."""
        tables = {name: list(paths) for name, paths in self.paths.items()}
        return {"tables": tables, "typed": self.typed, "origin": origin}

    def fingerprint(self, tables: Iterable[Table]) -> str:
        """Hash the tables' file paths, sizes and modification times without opening the files."""
        paths = [
            path
            for table in filter(self.has, tables)
            for path in self.paths[table.name]
        ]
        files_df = self.spark.read.format("binaryFile").load(
            paths, recursiveFileLookup=True
        )
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return files_df.agg(concat_ws("-", count("*"), F.hex(digest))).first()[0]

    def has(self, table: Table) -> bool:
        paths = self.paths.get(table.name, ())
        return table.name in self.frames or any(
            Location(self.spark, p).exists() for p in paths
        )

    def own_tables(self) -> list[Table]:
        """Return the core tables plus any optional tables present in this store."""
        return [*schema.CORE_TABLES, *filter(self.has, schema.OPTIONAL_TABLES)]

    def table(self, table: Table) -> DataFrame:
        """Return a table's rows exactly as stored."""
        if table.name in self.frames:
            return self.frames[table.name]
        if table.name not in self.paths:
            raise ValueError(f"the store has no table {table.name}")
        return self.spark.read.schema(table.schema(self.typed)).parquet(
            *self.paths[table.name]
        )

    def create_views(self) -> None:
        """Register each available table as a temporary view for ad hoc `spark.sql` queries."""
        for table in filter(self.has, schema.TABLES.values()):
            parse_date_columns(self.table(table), table).createOrReplaceTempView(
                table.name
            )

    roles = _table_property(schema.ROLES)
    statuses = _table_property(schema.STATUSES)
    categories = _table_property(schema.CATEGORIES)
    manufacturers = _table_property(schema.MANUFACTURERS)
    suppliers = _table_property(schema.SUPPLIERS)
    pickup_points = _table_property(schema.PICKUP_POINTS)
    users = _table_property(schema.USERS)
    products = _table_property(schema.PRODUCTS)
    order_items = _table_property(schema.ORDER_ITEMS)
    product_logs = _table_property(schema.PRODUCT_LOGS)
    product_changes = _table_property(schema.PRODUCT_CHANGES)
    photo_files = _table_property(schema.PHOTO_FILES)

    @property
    def orders(self) -> DataFrame:
        """The orders with both date columns parsed. Unparseable dates become null."""
        return parse_date_columns(self.table(schema.ORDERS), schema.ORDERS)

    def dated_orders(
        self, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """Return `orders` with a valid order date, optionally from `first` to `last` inclusive."""
        orders_df = self.table(schema.ORDERS)
        stored_type = orders_df.schema["order_date"].dataType

        # ISO date strings sort chronologically, so filter before parsing for predicate pushdown.
        def to_stored_literal(day: date) -> Column:
            return lit(day.isoformat()).cast(stored_type)

        if first is not None:
            orders_df = orders_df.filter(col("order_date") >= to_stored_literal(first))
        if last is not None:
            orders_df = orders_df.filter(col("order_date") <= to_stored_literal(last))
        return parse_date_columns(orders_df, schema.ORDERS).filter(
            isnotnull("order_date")
        )


def is_published(spark: SparkSession, folder: str, origin: object) -> bool:
    """Return whether `folder` holds the store built from `origin`. Raise if it holds another."""
    if manifest := ReleaseManifests(spark, folder).current:
        if manifest.get("origin") != origin:
            raise FileExistsError(
                f"{folder} holds the output of another job or of other inputs"
            )
        return True
    if Store.open(spark, folder).has(schema.PRODUCTS):
        raise FileExistsError(f"{folder} already holds a store")
    return False


def publish_store(
    folder: str,
    base: Store,
    new_rows: Mapping[str, DataFrame],
    origin: object = None,
    check: Callable[[Store], None] | None = None,
) -> Store:
    """Publish a store made up of the files of `base` plus `new_rows`, keyed by table name.

    The files of `base` are referenced, not copied. New rows are committed atomically. `check`
    validates the written store first and can raise to abort the commit. `origin` is any JSON value
    that records the store's lineage.
    """
    releases = ReleaseManifests(base.spark, folder)
    part = releases.new_part()
    manifest = base.manifest(origin)
    tables = manifest["tables"]
    for name in new_rows:
        tables.setdefault(name, []).append(f"{part}/{name}")

    def write_table(name: str) -> None:
        new_rows[name].write.parquet(releases.path(tables[name][-1]))

    run_concurrently(base.spark, write_table, new_rows)
    if check:
        check(
            replace(
                base,
                paths={name: [*map(releases.path, tables[name])] for name in tables},
            )
        )
    releases.publish(manifest)
    return Store.open(base.spark, folder)


def parse_date_columns(df: DataFrame, table: Table) -> DataFrame:
    """Parse any of the table's date columns that are still strings."""
    string_columns = [
        name for name in table.text_dates if df.schema[name].dataType == schema.TEXT
    ]
    return df.withColumns({name: parse_date(name) for name in string_columns})
