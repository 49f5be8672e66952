"""Repair malformed orders and order lines, and quarantine those that cannot be repaired."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from tillworks.functions.dates import parse_date_lenient
from tillworks.functions.text import search_key
from tillworks.operators.duplicates import duplicate_orders
from tillworks.scaling.joins import skew_join
from tillworks.sources.schema import ORDER_ITEMS, ORDERS, QUARANTINE_TABLES, Table
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Store


class RepairError(RuntimeError):
    """Raised when repaired tables fail the row count or referential integrity check."""


@dataclass(frozen=True)
class RepairResult:
    """Original `rows` plus the repaired value of `column` (`mended`) and any quarantine `reason`."""

    table: Table
    column: str
    rows: DataFrame

    def clean(self) -> DataFrame:
        valid_df = self.rows.filter(isnull("reason")).withColumn(
            self.column, col("mended")
        )
        return valid_df.select(*self.table.columns)

    def quarantined(self) -> DataFrame:
        return self.rows.filter(isnotnull("reason")).select(
            *self.table.columns, "reason"
        )

    def touched(self) -> DataFrame:
        """Return the outcome and the old and new values of each quarantined or repaired row."""
        is_changed = col(self.column) != col("mended")
        return self.rows.filter(isnotnull("reason") | is_changed).select(
            lit(self.table.name).alias("table_name"),
            col(self.table.key).cast("string").alias("row_key"),
            coalesce("reason", lit("repaired")).alias("outcome"),
            col(self.column).cast("string").alias("old_value"),
            when(isnull("reason"), col("mended").cast("string")).alias("new_value"),
        )


def repair_orders(store: Store) -> tuple[RepairResult, RepairResult]:
    """Return the repair results for all orders and all order lines.

    Dates in other common formats are normalized. An unknown article is replaced if exactly one
    product matches it, ignoring case and padding. Rows are then quarantined with the first reason
    that applies: null_key, bad_date or duplicate for orders, and unknown_order, quarantined_order
    or unknown_article for lines.
    """
    raw_orders = store.table(ORDERS)
    parsed_date = parse_date_lenient(col("order_date").cast("string")).cast(
        raw_orders.schema["order_date"].dataType
    )
    orders = raw_orders.withColumn("mended", parsed_date)
    lines = materialize(_with_repaired_articles(store))
    repaired_store = store.with_tables(
        store_orders=orders.withColumn("order_date", coalesce("mended", "order_date")),
        order_items=lines.withColumn("article", coalesce("mended", "article")),
    )
    duplicates = duplicate_orders(repaired_store).select(
        "order_id", "original_order_id"
    )
    order_reason = (
        when(isnull("order_id"), "null_key")
        .when(isnull("mended"), "bad_date")
        .when(isnotnull("original_order_id"), "duplicate")
    )
    orders = materialize(
        orders.join(duplicates, "order_id", "left").withColumn("reason", order_reason)
    )

    order_flags = orders.select("order_id", isnull("reason").alias("is_published"))
    line_reason = (
        when(isnull("is_published"), "unknown_order")
        .when(~col("is_published"), "quarantined_order")
        .when(isnull("mended"), "unknown_article")
    )
    lines = materialize(
        lines.join(order_flags, "order_id", "left").withColumn("reason", line_reason)
    )
    return RepairResult(ORDERS, "order_date", orders), RepairResult(
        ORDER_ITEMS, "article", lines
    )


def check_repair(before: Store, after: Store) -> None:
    """Raise RepairError unless row counts reconcile and every line has an order and a product."""
    for table, quarantine in QUARANTINE_TABLES.items():
        input_count = before.table(table).count()
        output_count = after.table(table).count() + after.table(quarantine).count()
        if output_count != input_count:
            raise RepairError(
                f"{table.name} has {input_count} rows, but {output_count} were written"
            )
    lines = after.order_items
    without_order = lines.join(after.table(ORDERS), "order_id", "left_anti")
    without_product = lines.join(after.products, "article", "left_anti")
    if orphan := without_order.unionByName(without_product).first():
        raise RepairError(f"line {orphan.order_item_id} lacks its order or its product")


def _with_repaired_articles(store: Store) -> DataFrame:
    """Return order lines with the matching product article as `mended`, or null if unresolved."""
    known_articles = store.products.select(
        "article", col("article").alias("exact")
    ).dropna()
    unique_matches = (
        known_articles.groupBy(search_key("article").alias("spelling"))
        .agg(F.min("article").alias("meant"), count("*").alias("matches"))
        .filter(col("matches") == 1)
    )
    article_mapping = (
        store.order_items.select("article", search_key("article").alias("spelling"))
        .distinct()
        .join(known_articles, "article", "left")
        .join(unique_matches, "spelling", "left")
        .select("article", coalesce("exact", "meant").alias("mended"))
    )
    return skew_join(store.order_items, article_mapping, ["article"], "left")
