"""Data quality checks for constraints that files cannot enforce. Rows are reported, not dropped."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillworks.functions.columns import explode_non_null
from tillworks.functions.frames import union_all
from tillworks.functions.money import AMOUNT_TYPE
from tillworks.functions.product_rules import INSERT, VALUE_LIMITS
from tillworks.scaling.copies import replicate_rows
from tillworks.scaling.joins import skew_join, balanced_join
from tillworks.sources.schema import PRODUCT_CHANGES, PRODUCTS, Table
from tillworks.sources.store import Store


def range_violations(store: Store) -> DataFrame:
    """Return stored and submitted product values that are outside the entry form's limits."""
    stored = _find_out_of_range_values(store.products, PRODUCTS)
    submitted = _find_out_of_range_values(
        store.product_changes, PRODUCT_CHANGES
    ).distinct()
    return stored.unionByName(submitted)


def key_violations(store: Store) -> DataFrame:
    """Report nulls in key and required columns, and every row that violates uniqueness."""
    tables = {table: store.table(table) for table in store.own_tables()}
    violation_counts = union_all(
        _count_violations(df, table) for table, df in tables.items()
    )
    unique_violations = (
        _find_unique_violations(df, table, name)
        for table, df in tables.items()
        for name in table.unique
    )
    return union_all(
        [
            replicate_rows(violation_counts, "rows", "copy").drop("rows", "copy"),
            *unique_violations,
        ]
    )


def bulk_load_violations(store: Store) -> DataFrame:
    """Return the `key_violations` after a simulated, unvalidated load of all submitted inserts."""
    inserts = store.product_changes.filter(col("change_type") == INSERT).dropDuplicates(
        ["seq"]
    )
    loaded_products = store.products.unionByName(inserts.select(*PRODUCTS.columns))
    return key_violations(store.with_tables(products=loaded_products))


def orphan_references(store: Store) -> DataFrame:
    """Return every non-null foreign key that has no match in its parent table."""

    def find_orphans(child: Table, parent: Table) -> DataFrame:
        child_df = store.table(child).filter(isnotnull(parent.key))
        return balanced_join(
            child_df, store.table(parent), parent.key, "left_anti", by=child.key
        )

    tables = store.own_tables()
    return union_all(
        find_orphans(child, parent).select(
            *_place(child),
            lit(parent.key).alias("column_name"),
            lit("foreign_key").alias("rule"),
            col(parent.key).cast("string").alias("value"),
        )
        for child in tables
        for parent in child.parents
        if parent in tables
    )


def _find_out_of_range_values(df: DataFrame, table: Table) -> DataFrame:
    """Check all limits in one scan. Predicate pushdown can skip files without violations."""
    conditions, violations = [], []
    for name, (min_value, max_value) in VALUE_LIMITS.items():
        value = col(name)
        violation = struct(
            lit(name).alias("column_name"),
            when(value < min_value, "below_min").otherwise("above_max").alias("rule"),
            value.cast(AMOUNT_TYPE).alias("value"),
        )
        conditions.append((value < min_value) | (value > max_value))
        violations.append(when(conditions[-1], violation))
    invalid_df = df.filter(reduce(operator.or_, conditions))
    return invalid_df.select(*_place(table), explode_non_null(*violations))


def _count_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count duplicate-key and not-null violations per key value, column and rule.

    A violation identifies its row only by key, so the counts need no join back to `df`.
    """
    key_count = F.count(table.key)
    counts = {(table.key, "duplicate"): when(key_count > 1, key_count)}
    for name in (table.key, *table.required):
        counts[name, "not_null"] = count_if(isnull(name))
    violations = (
        struct(
            lit(name).alias("column_name"), lit(rule).alias("rule"), count.alias("rows")
        )
        for (name, rule), count in counts.items()
    )
    has_violations = greatest(*counts.values()) > 0
    return (
        df.groupBy(table.key)
        .agg(when(has_violations, array(*violations)).alias("findings"))
        .select(*_place(table), inline("findings"))
        .filter(col("rows") > 0)
    )


def _find_unique_violations(df: DataFrame, table: Table, column: str) -> DataFrame:
    """Report every row that violates the unique constraint on `column`."""
    duplicates = (
        df.groupBy(column).agg(F.count(column).alias("rows")).filter(col("rows") > 1)
    )
    return skew_join(df, duplicates, [column], "left_semi").select(
        *_place(table), lit(column).alias("column_name"), lit("duplicate").alias("rule")
    )


def _place(table: Table) -> list[Column]:
    """Return the table name and row key columns that locate a violation."""
    return [
        lit(table.name).alias("table_name"),
        col(table.key).cast("string").alias("row_key"),
    ]
