"""Tests for loading raw exports into a typed store."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.stores import make_small_tables, write_rows, write_store
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    stopped_at,
)
from tillworks import Store, year_review
from tillworks.definitions import get_sql_definition, with_shared_ctes
from tillworks.plans import catalog
from tillworks.plans.loading import load_store
from tillworks.sources.csv_files import write_csv
from tillworks.sources.raw import SchemaError
from tillworks.sources.schema import CORE_TABLES, ORDERS
from tillworks.sources.store import parse_date_columns


def write_store_without_column(folder, column):
    path = Path(write_store(folder, make_small_tables())) / "products.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    return str(folder)


def assert_same_tables(loaded, source):
    for table in CORE_TABLES:
        expected_df = parse_date_columns(source.table(table), table)
        assert_same_rows(collect_rows(loaded.table(table)), collect_rows(expected_df))


def test_load_profile_counts_rows_nulls_and_unparseable_dates(
    spark, messy_dir, tmp_path
):
    with stopped_at(1, tmp_path):
        load_store(spark, messy_dir, tmp_path)
    load_store(spark, messy_dir, tmp_path)
    profile_df = load_store(spark, messy_dir, tmp_path)

    conn, expected = connect_duckdb(messy_dir), []
    for table in CORE_TABLES:
        typed_table = "typed_orders" if table is ORDERS else table.name
        for column in table.columns:
            count_sql = f"SELECT count(*), count({column}) FROM"
            total, non_null = conn.execute(f"{count_sql} {table.name}").fetchone()
            _, parsed = conn.execute(
                with_shared_ctes(f"{count_sql} {typed_table}")
            ).fetchone()
            expected.append(
                (table.name, column, total, total - parsed, non_null - parsed)
            )
    assert_same_rows(collect_rows(profile_df), expected)
    assert_same_tables(Store.open(spark, tmp_path), Store.open(spark, messy_dir))


def test_jobs_run_on_loaded_store(spark, messy_dir, tmp_path):
    load_store(spark, messy_dir, tmp_path)
    for job in (
        year_review.low_stock,
        year_review.orders_in_period,
        catalog.catalog_flags,
    ):
        assert_matches_sql(
            job(spark, tmp_path), messy_dir, get_sql_definition(job.__name__)
        )


def test_missing_discount_column_defaults_to_zero(spark, tmp_path):
    load_store(
        spark,
        write_store_without_column(tmp_path / "raw", "discount"),
        tmp_path / "typed",
    )
    assert (
        collect_rows(Store.open(spark, tmp_path / "typed").products, "discount")
        == [(0,)] * 6
    )


def test_missing_column_raises_schema_error(spark, tmp_path):
    with pytest.raises(SchemaError, match="products.*price"):
        load_store(spark, write_store_without_column(tmp_path, "price"))


def test_missing_table_raises_schema_error(spark, tmp_path):
    for table in CORE_TABLES[:-1]:
        write_rows(tmp_path / f"{table.name}.parquet", table.name, [])
    with pytest.raises(SchemaError, match="table product_logs is missing"):
        load_store(spark, str(tmp_path))


@pytest.mark.parametrize("file_format", ["csv", "orc"])
def test_other_file_formats_load_same_rows(spark, small, tmp_path, file_format):
    for table in CORE_TABLES:
        path = str(tmp_path / "raw" / f"{table.name}.{file_format}")
        if file_format == "csv":
            write_csv(small.table(table), path)
        else:
            small.table(table).write.orc(path)
    load_store(spark, str(tmp_path / "raw"), tmp_path / "typed", file_format)
    assert_same_tables(Store.open(spark, tmp_path / "typed"), small)
