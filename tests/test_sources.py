"""Tests for CSV I/O, stored tables and scratch storage."""

import csv
import io
from datetime import date
from itertools import product
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_matches_sql, assert_same_rows, collect_rows, stopped_at
from tillworks import Store
from tillworks.definitions import get_sql_definition
from tillworks.operators import basket_rank
from tillworks.operators.incremental import DailySales
from tillworks.plans import audit, catalog, sales
from tillworks.session import session_settings
from tillworks.sources import scratch, tables
from tillworks.sources.csv_files import read_csv, write_csv
from tillworks.sources.tables import StoredTable

# Synthetic values that CSV writers and readers tend to corrupt.
EDGE_CASE_STRINGS = [
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\r\n",
    "x\n",
    " x ",
    "\tx\t",
    " ",
    '"',
    '""',
    '"a"b',
    ' "a" ',
]
EDGE_CASE_STRINGS += [
    'a"\r\n"b',
    "a\\",
    '\\"',
    "a,b",
    "#x",
    "None",
    "null",
    "🔥",
    "я" * 60_000,
    "",
    None,
]
EDGE_CASE_STRINGS += ["a\0b", "a,\0\\\0", "\\\\", "a\\,b"]


def blanks_as_nulls(rows):
    return [tuple(None if value == "" else value for value in row) for row in rows]


@pytest.fixture(scope="module")
def awkward(spark):
    combinations = map("".join, product('a", \r\n\\\0', repeat=4))
    rows = [
        *(
            (text, n, text)
            for n, text in enumerate([*EDGE_CASE_STRINGS, *combinations])
        ),
        (None, None, None),
    ]
    return spark.createDataFrame(rows, "first string, n long, last string")


def test_write_csv_matches_stdlib_writer_bytes(awkward, tmp_path):
    write_csv(awkward.coalesce(1), str(tmp_path / "out.csv"))
    expected = io.StringIO(newline="")
    csv.writer(expected).writerows([awkward.columns, *collect_rows(awkward)])
    (part_file,) = tmp_path.glob("out.csv/part-*")
    assert part_file.read_bytes() == expected.getvalue().encode()


@pytest.mark.parametrize("columns", [["first", "n", "last"], ["first"]])
def test_csv_round_trip_across_multiple_files(spark, awkward, tmp_path, columns):
    df = awkward.select(columns)
    write_csv(df, str(tmp_path / "out.csv"))
    reloaded_df = read_csv(spark, str(tmp_path / "out.csv"), df.schema)
    assert_same_rows(collect_rows(reloaded_df), blanks_as_nulls(collect_rows(df)))


def test_empty_csv_has_header_and_is_not_overwritten(awkward, tmp_path):
    path = str(tmp_path / "out.csv")
    write_csv(awkward.filter("n < 0"), path, {"n": "Ср. чек, Р"})
    with pytest.raises(FileExistsError):
        write_csv(awkward, path)
    content = b"".join(file.read_bytes() for file in Path(path).glob("part-*"))
    assert content.decode() == '"Ср. чек, Р"\r\n'


def test_read_csv_raises_on_header_mismatch(spark, awkward, tmp_path):
    write_csv(awkward.select("n"), str(tmp_path / "out.csv"))
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(
            spark, str(tmp_path / "out.csv"), StructType.fromDDL("m long")
        ).collect()


@pytest.mark.parametrize("store", ["messy_dir", "sample_dir"])
def test_catalog_csv_round_trip_preserves_schema_and_rows(spark, request, store):
    store_dir = request.getfixturevalue(store)
    products = Store.open(spark, store_dir).products
    reloaded_df = catalog.catalog_csv_round_trip(spark, store_dir)
    assert reloaded_df.schema == products.schema
    assert_same_rows(collect_rows(reloaded_df), blanks_as_nulls(collect_rows(products)))


def test_audit_export_includes_every_entry(spark, messy_dir):
    logs = Store.open(spark, messy_dir).product_logs
    expected = collect_rows(
        logs, *(logs[name].cast("string") for name in audit.AUDIT_LOG_HEADINGS)
    )
    assert_same_rows(
        collect_rows(audit.audit_history_export(spark, messy_dir)),
        blanks_as_nulls(expected),
    )


def test_audit_export_is_sorted_newest_first_across_files(spark, messy_dir, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        audit.audit_history_export(spark, messy_dir, tmp_path)
    files = sorted(tmp_path.glob("reports/*.csv/part-*"))
    contents = [file.read_bytes().decode() for file in files]
    parts = [list(csv.reader(io.StringIO(text, newline=""))) for text in contents]
    assert len(parts) > 1 and all(
        part[0] == [*audit.AUDIT_LOG_HEADINGS.values()] for part in parts
    )
    logs = Store.open(spark, messy_dir).product_logs
    string_columns = (logs[name].cast("string") for name in audit.AUDIT_LOG_HEADINGS)
    entries = collect_rows(logs, "log_id", *string_columns)
    expected = [
        [value or "" for value in entry[1:]] for entry in sorted(entries, reverse=True)
    ]
    assert [record for part in parts for record in part[1:]] == expected


def test_photo_scan_includes_empty_and_hidden_files(spark, small_dir, tmp_path):
    sizes = {"a1.png": 0, "_DSC1.jpg": 3, ".a1.png.crc": 4, "10:30 %20 {я}*.jpg": 5}
    photo_dir = tmp_path / "photos"
    (photo_dir / "a2.png").mkdir(parents=True)
    for name, size in sizes.items():
        (photo_dir / name).write_bytes(bytes(size))
    assert_same_rows(
        collect_rows(
            catalog.photo_folder_audit(spark, small_dir, photo_dir, tmp_path / "out")
        ),
        [("a1.png", 0, 1, "empty"), ("a2.png", None, 1, "missing")]
        + [(name, size, 0, "unused") for name, size in sizes.items() if size],
    )
    scanned_flags = catalog.catalog_flags(spark, small_dir, photo_dir=photo_dir)
    for flags in (scanned_flags, catalog.catalog_flags(spark, tmp_path / "out")):
        assert collect_rows(flags.filter("NOT photo_missing"), "article") == [("A1",)]
    with pytest.raises(FileNotFoundError, match="elsewhere"):
        catalog.photo_folder_audit(spark, small_dir, tmp_path / "elsewhere")


@pytest.mark.parametrize("bystanders", [0, 5000])
def test_upserts_deletes_and_compaction(spark, tmp_path, monkeypatch, bystanders):
    def make_df(*pairs):
        return spark.createDataFrame(list(pairs), "key string, n long")

    monkeypatch.setattr(tables, "PARTS_PER_MERGE", 3)
    unchanged_rows = {f"other {n}": n for n in range(bystanders)}
    table = StoredTable(spark, tmp_path, key=["key"])
    steps = [
        (
            make_df(("a", 1), ("b", 1), (None, 1), *unchanged_rows.items()),
            None,
            {"a": 1, "b": 1, None: 1},
        ),
        (make_df(("a", 2), (None, 2)), None, {"a": 2, "b": 1, None: 2}),
        (make_df(("b", 3)), make_df(("a", 2), ("b", 1)), {"b": 3, None: 2}),
        (make_df(("c", 4)), None, {"b": 3, "c": 4, None: 2}),
        (make_df(("a", 5)), None, {"a": 5, "b": 3, "c": 4, None: 2}),
    ]
    for position, (updates_df, replaced_df, expected) in enumerate(steps):
        table.upsert(updates_df, position, replaced_df)
        table.upsert(make_df(("repeat", 0)), position)
        actual = collect_rows(StoredTable(spark, tmp_path).read())
        assert_same_rows(actual, [*expected.items(), *unchanged_rows.items()])


def test_appends_are_compacted_and_idempotent_by_position(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_MERGE", 3)
    table = StoredTable(spark, tmp_path)
    for position in (0, 1, 2, 2):
        table.append(spark.range(position, position + 1), position)
    assert sorted(collect_rows(table.read())) == [(0,), (1,), (2,)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_small_appends_do_not_rewrite_large_part(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.append(spark.range(40, 100_000))
    large_part_files = set(table.read().inputFiles())
    for n in range(40):
        table.append(spark.range(n, n + 1, numPartitions=1))
    files = set(table.read().inputFiles())
    assert (
        large_part_files <= files
        and len({Path(file).parent for file in files}) <= tables.PARTS_PER_MERGE
    )
    assert sorted(collect_rows(table.read())) == [(n,) for n in range(100_000)]


def test_conflicting_commit_from_second_writer_is_rejected(spark, tmp_path):
    first_writer = StoredTable(spark, tmp_path)
    second_writer = StoredTable(spark, tmp_path)
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert StoredTable(spark, tmp_path).read().count() == 1


@pytest.mark.parametrize(
    "job, rows", [(sales.order_totals, 9), (sales.sales_line_facts, 11)]
)
def test_monthly_table_overwrites_atomically_and_prunes_partitions(
    spark, small_dir, tmp_path, job, rows
):
    job(spark, small_dir, tmp_path)
    with stopped_at(1, tmp_path):
        job(spark, small_dir, tmp_path)
    assert StoredTable(spark, tmp_path).read().count() == rows
    assert job(spark, small_dir, tmp_path).count() == rows

    # Corrupt another month's files to verify that only the March partition is read.
    for file in tmp_path.glob("*/month=2025-04/*.parquet"):
        file.write_bytes(b"not Parquet")
    march_df = StoredTable(spark, tmp_path).read(months=["2025-03"])
    assert sorted(collect_rows(march_df, "order_id")) == [("O3",), ("O4",)]


def test_daily_sales_merge_resumes_after_failure_and_is_idempotent(
    spark, messy_dir, tmp_path
):
    store = Store.open(spark, messy_dir)
    max_item_id = max(collect_rows(store.order_items, "order_item_id"))[0]
    with stopped_at(3, tmp_path):
        sales.daily_sales_incremental_merge(spark, messy_dir, tmp_path)
    table = DailySales(spark, tmp_path)
    assert 0 < table.position < max_item_id
    table.merge(store, through=table.position)

    for increments in (2, 3):
        merged_df = sales.daily_sales_incremental_merge(
            spark, messy_dir, tmp_path, increments
        )
        assert_matches_sql(
            merged_df, messy_dir, get_sql_definition("daily_sales_incremental_merge")
        )
    assert DailySales(spark, tmp_path).position == max_item_id


def test_views_allow_ad_hoc_sql(spark, small):
    small.create_views()
    assert spark.sql("SELECT max(order_date) FROM store_orders").first()[0] == date(
        2025, 5, 5
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "kept.txt").write_text("someone else's file")
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with session_settings(spark, {scratch.CHECKPOINT_DIR_SETTING: str(tmp_path)}):
            with scratch.scratch_scope():
                files = scratch.materialize(spark.range(5)).inputFiles()
                assert files and all(str(tmp_path) in file for file in files)
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


def test_copurchase_rank_deletes_previous_iteration_tables(messy, monkeypatch):
    scratch_dirs = []

    def materialize_spy(df):
        materialized_df = scratch.materialize(df)
        scratch_dirs.append(
            Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent
        )
        return materialized_df

    monkeypatch.setattr(basket_rank, "materialize", materialize_spy)
    assert basket_rank.copurchase_rank(messy).count() > 0
    _, _, *dirs_exist = [path.exists() for path in scratch_dirs]
    assert len(dirs_exist) > 1 and dirs_exist == [False] * (len(dirs_exist) - 1) + [
        True
    ]


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_shared_folder(mock_spark)
