"""Merge submitted changes into the catalog as if they were applied sequentially in `seq` order.

No replay loop is needed. After a valid insert an article exists whether or not the insert was
accepted, and after a valid delete it does not. Whether a change is accepted therefore depends only
on the latest preceding valid insert or delete, or on the stored catalog if there is none.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from tillworks.functions.audit_text import (
    audit_action,
    format_details,
    diff_fields,
    tracked_values,
)
from tillworks.functions.columns import ColumnOrName, explode_non_null, coalesce_zero
from tillworks.functions.dates import truncate_to_second
from tillworks.functions.product_rules import (
    DELETE,
    INSERT,
    UPDATE,
    change_rejection_reason,
)
from tillworks.scaling.joins import skew_join
from tillworks.scaling.ordering import SlicedWindow, count_before, last_before
from tillworks.sources.schema import PRODUCT_CHANGES, PRODUCT_LOGS, PRODUCTS
from tillworks.sources.scratch import materialize


@dataclass(frozen=True)
class Merge:
    """Result of `merge_changes`. All views share the materialized `verdicts` DataFrame."""

    stored: DataFrame
    verdicts: DataFrame
    only: str | None

    def products(self) -> DataFrame:
        """Return the merged catalog. `last_seq` is a product's last accepted change, or null."""
        accepted = self.accepted()
        unchanged = self.stored.join(
            accepted.select("article").distinct(), "article", "left_anti"
        )
        changed = _latest_per_article(accepted).filter(col("change_type") != DELETE)
        return changed.select(
            *PRODUCTS.columns, col("seq").alias("last_seq")
        ).unionByName(unchanged.select(*PRODUCTS.columns), allowMissingColumns=True)

    def accepted(self) -> DataFrame:
        """Return the accepted changes."""
        return self.verdicts.filter(isnull("reason"))

    def rejected(self) -> DataFrame:
        """Return the rejected changes with all their columns and the rejection reason."""
        return self.verdicts.filter(isnotnull("reason")).select(
            *PRODUCT_CHANGES.columns, "reason"
        )

    def audit(self, logs: DataFrame) -> DataFrame:
        """Return the audit rows to append to `logs`, one per accepted change in `seq` order.

        An update lists the fields that differ from the previous version. A delete records the
        product's name at the time of deletion.
        """
        change_type = col("change_type")
        accepted = self.accepted().withColumnRenamed("stored_values", "before")
        # An insert-only or delete-only merge accepts at most one change per article.
        needs_history = self.only not in (INSERT, DELETE)
        if needs_history:
            prior_values = last_before(when(change_type != DELETE, tracked_values()))
            accepted = _order_within_article(accepted).scan(
                accepted, submitted=prior_values
            )
            accepted = accepted.withColumn("before", coalesce("submitted", "before"))
        deleted_name = when(change_type == DELETE, col("before.product_name"))
        details = when(
            change_type == UPDATE, format_details(col("before"), tracked_values())
        )
        entries = accepted.select(
            *("seq", "article", "user_name", "action_time"),
            audit_action(change_type).alias("action"),
            deleted_name.otherwise(col("product_name")).alias("product_name"),
            details.alias("details"),
        )
        # Id assignment reads its input more than once, so materialize to avoid repeating the scan.
        return build_audit_rows(
            logs, materialize(entries) if needs_history else entries
        )


def merge_changes(
    products: DataFrame, changes: DataFrame, only: str | None = None
) -> Merge:
    """Validate and merge a batch of inserts, updates and deletes, or `only` one change type.

    Changes are deduplicated by `seq`. A rejected change has no effect and gets the first matching
    reason: unknown_type, missing_value, out_of_range, article_exists (insert) or article_unknown
    (update, delete).
    """
    change_type = col("change_type")
    is_insert = change_type == INSERT
    if only is not None:
        changes = changes.filter(change_type == only)
    validated = changes.dropDuplicates(["seq"]).withColumn(
        "fault", change_rejection_reason()
    )

    exists = isnotnull("stored_values")
    # An update-only merge never changes which articles exist.
    if only != UPDATE:
        exists_after = when(isnull("fault") & (change_type != UPDATE), is_insert)
        validated = _order_within_article(changes).scan(
            validated, left_present=last_before(exists_after)
        )
        exists = coalesce("left_present", exists)
    conflict = when(is_insert & exists, "article_exists").when(
        ~is_insert & ~exists, "article_unknown"
    )

    stored = products.select(
        "article", tracked_values().alias("stored_values")
    ).dropna()
    validation_results = skew_join(validated, stored, ["article"], "left").select(
        *PRODUCT_CHANGES.columns,
        "stored_values",
        coalesce("fault", conflict).alias("reason"),
    )
    return Merge(products, materialize(validation_results), only)


def insert_products(products: DataFrame, changes: DataFrame) -> Merge:
    """Merge only the inserts, keeping the first valid insert for each new article."""
    return merge_changes(products, changes, only=INSERT)


def update_products(products: DataFrame, changes: DataFrame) -> Merge:
    """Merge only the updates, without inserting unknown articles.

    The latest valid update overwrites every column, including with nulls.
    """
    return merge_changes(products, changes, only=UPDATE)


def delete_products(products: DataFrame, changes: DataFrame) -> Merge:
    """Merge only the deletes. Order lines of a deleted product are left orphaned."""
    return merge_changes(products, changes, only=DELETE)


def decisive_changes(valid_changes: DataFrame) -> DataFrame:
    """Compact valid changes to those that determine each article's state after a merge.

    Keeps up to three per article: the last delete, the first insert after it and the last update.
    """
    seq = col("seq")
    is_insert = col("change_type") == INSERT
    deletes = valid_changes.filter(col("change_type") == DELETE)
    last_deletes = deletes.groupBy("article").agg(F.max(seq).alias("_deleted"))
    order_by = [when(is_insert, seq), seq.desc()]
    row_num = row_number().over(
        Window.partitionBy("article", "change_type").orderBy(*order_by)
    )
    return (
        skew_join(valid_changes, last_deletes, ["article"], "left")
        .filter(seq >= coalesce("_deleted", seq))
        .withColumn("_place", row_num)
        .filter(col("_place") == 1)
        .select(valid_changes.columns)
    )


def proposed_versions(changes: DataFrame) -> DataFrame:
    """Return each article's latest submitted update as a product row, without validation."""
    updates = changes.filter((col("change_type") == UPDATE) & isnotnull("article"))
    return _latest_per_article(updates).select(*PRODUCTS.columns)


def product_diff(old_products: DataFrame, new_products: DataFrame) -> DataFrame:
    """Return one row per tracked field that differs between two versions of a product."""
    before = old_products.select("article", tracked_values().alias("before"))
    after = new_products.select("article", tracked_values().alias("after"))
    differences = diff_fields(col("before"), col("after"))
    return before.join(after, "article").select(
        "article", explode_non_null(*differences)
    )


def assign_ids(
    existing: DataFrame,
    new_rows: DataFrame,
    id_column: str,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Assign consecutive ids after the maximum id in `existing`. `order_by` must be unique."""
    max_id = existing.agg(coalesce_zero(F.max(id_column))).scalar()
    indexed = SlicedWindow(new_rows, [], order_by).scan(
        new_rows, _earlier=count_before()
    )
    return indexed.withColumn(id_column, max_id + col("_earlier") + 1).drop("_earlier")


def append_audit(
    logs: DataFrame, entries: DataFrame, order_by: Sequence[ColumnOrName] = ("seq",)
) -> DataFrame:
    """Return `logs` with entries from any source appended, formatted by `build_audit_rows`."""
    return logs.unionByName(build_audit_rows(logs, entries, order_by))


def build_audit_rows(
    logs: DataFrame, entries: DataFrame, order_by: Sequence[ColumnOrName] = ("seq",)
) -> DataFrame:
    """Convert entries into audit rows to append to `logs`.

    Assigns increasing ids in `order_by` order, truncates timestamps to the second and defaults
    missing details to an empty string.
    """
    details = col("details") if "details" in entries.columns else lit(None)
    audit_rows = assign_ids(logs, entries, "log_id", order_by).withColumns(
        {
            "details": coalesce(details, lit("")),
            "action_time": truncate_to_second("action_time"),
        }
    )
    return audit_rows.select(*PRODUCT_LOGS.columns)


def _order_within_article(changes: DataFrame) -> SlicedWindow:
    return SlicedWindow(changes, ["article"], ["seq"])


def _latest_per_article(changes: DataFrame) -> DataFrame:
    # Spark applies the rank limit before the shuffle, so each task emits one row per article.
    latest_first = Window.partitionBy("article").orderBy(desc("seq"))
    ranked = changes.withColumn("_age", row_number().over(latest_first))
    return ranked.filter(col("_age") == 1).drop("_age")
