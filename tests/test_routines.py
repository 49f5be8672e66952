"""Tests for jobs that publish multiple outputs atomically: day close, order repair and reorders."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.stores import (
    change,
    lines,
    order,
    product,
    make_small_tables,
    write_rows,
    write_store,
)
from tests.support import assert_same_rows, connect_duckdb, collect_rows, stopped_at
from tillworks import Store
from tillworks.definitions import get_sql_definition
from tillworks.operators import repairs
from tillworks.plans.day_close import CONTROL_COLUMNS, store_day_close
from tillworks.plans.inventory import supplier_reorder_plan
from tillworks.plans.loading import repair_orders
from tillworks.plans.reports import REPORT_NAMES
from tillworks.sources.exports import resolve_current_exports_path, run_history
from tillworks.sources.schema import (
    ORDER_ITEMS,
    ORDERS,
    PRODUCT_CHANGES,
    PRODUCTS,
    QUARANTINE_TABLES,
)


def test_day_close_reports_on_updated_catalog_and_publishes_atomically(
    spark, messy_dir, tmp_path
):
    run_time = datetime(2025, 12, 31, 23)
    with stopped_at(1, tmp_path / "_releases"):
        store_day_close(spark, messy_dir, tmp_path, run_time=run_time)
    assert (
        not Store.open(spark, tmp_path).has(PRODUCTS)
        and not (tmp_path / "reports").exists()
    )

    conn = connect_duckdb(messy_dir)

    def get_control_totals(query, column=None):
        sum_expr = f"coalesce(sum({column}), 0)" if column else "NULL"
        return conn.execute(f"SELECT count(*), {sum_expr} FROM ({query})").fetchone()

    audit_log_query = (
        f"FROM product_logs UNION ALL FROM ({get_sql_definition('append_audit')})"
    )
    expected = {
        "product_logs": get_control_totals(audit_log_query),
        "rejected_product_changes": get_control_totals(
            get_sql_definition("rejected_product_changes")
        ),
    }
    conn.execute(
        f"CREATE TABLE closing AS {get_sql_definition('apply_product_changes')}"
    )
    conn.execute(
        "CREATE OR REPLACE VIEW products AS SELECT * EXCLUDE last_seq FROM closing"
    )
    expected["products"] = get_control_totals("FROM products", "price")
    expected["orphan_references"] = get_control_totals(
        get_sql_definition("orphan_references")
    )
    for name in REPORT_NAMES:
        expected[name] = get_control_totals(
            get_sql_definition(name), CONTROL_COLUMNS.get(name, "revenue")
        )

    for _ in range(2):
        summary = collect_rows(
            store_day_close(spark, messy_dir, tmp_path, run_time=run_time)
        )
        assert {output: tuple(totals) for output, *totals in summary} == expected
    assert_same_rows(
        collect_rows(run_history(spark, tmp_path)),
        [(run_time, n) for n in REPORT_NAMES],
    )


def test_day_close_defaults_to_now_and_rejects_changed_inputs(
    spark, small_dir, tmp_path
):
    start_time = datetime.now().replace(microsecond=0)
    write_rows(
        tmp_path / "feed/1.parquet", PRODUCT_CHANGES.name, [change(1, "delete", "A3")]
    )
    store_day_close(spark, small_dir, tmp_path / "out", tmp_path / "feed")
    assert (
        start_time
        <= run_history(spark, tmp_path / "out").first().run_time
        <= datetime.now()
    )
    write_rows(
        tmp_path / "feed/2.parquet", PRODUCT_CHANGES.name, [change(2, "delete", "A1")]
    )
    with pytest.raises(FileExistsError):
        store_day_close(spark, small_dir, tmp_path / "out", tmp_path / "feed")


@pytest.fixture
def mistyped_dir(tmp_path):
    raw_dates = {
        "O1": " 5.3.2025\t",
        "O2": "2025/3/05",
        "O3": "2025-2-30",
        "O4": "2025-3/5",
        None: "x",
    }
    tables = {
        "products": [product("A1"), product("b"), product("B")],
        "store_orders": [
            order(key, raw_date, user_id=1) for key, raw_date in raw_dates.items()
        ],
        "order_items": lines(
            *(
                (key, article, 1)
                for key, article in [("O1", " a1"), ("O2", "A1"), ("O3", "b")]
            ),
            *((key, " b", 1) for key in ("O1", "O2", None)),
        ),
    }
    return write_store(tmp_path / "raw", tables)


def test_repair_normalizes_fixable_rows_and_quarantines_others_unchanged(
    spark, mistyped_dir, tmp_path
):
    repair_orders(spark, mistyped_dir, tmp_path / "clean")
    clean_store = Store.open(spark, tmp_path / "clean")
    assert collect_rows(clean_store.table(ORDERS), "order_id", "order_date") == [
        ("O1", "2025-03-05")
    ]
    assert collect_rows(clean_store.order_items) == [(1, "O1", "A1", 1)]
    assert_same_rows(
        collect_rows(
            clean_store.table(QUARANTINE_TABLES[ORDERS]), "order_date", "reason"
        ),
        [("2025/3/05", "duplicate"), ("x", "null_key")]
        + [(raw_date, "bad_date") for raw_date in ("2025-2-30", "2025-3/5")],
    )
    assert sorted(
        collect_rows(
            clean_store.table(QUARANTINE_TABLES[ORDER_ITEMS]).drop(
                "order_id", "quantity"
            )
        )
    ) == [
        (2, "A1", "quarantined_order"),
        (3, "b", "quarantined_order"),
        (4, " b", "unknown_article"),
        (5, " b", "quarantined_order"),
        (6, " b", "unknown_order"),
    ]


def test_repair_is_not_published_on_row_count_mismatch(
    spark, mistyped_dir, tmp_path, monkeypatch
):
    original_clean = repairs.RepairResult.clean
    monkeypatch.setattr(
        repairs.RepairResult, "clean", lambda result: original_clean(result).limit(0)
    )
    with pytest.raises(repairs.RepairError, match="store_orders has 5 rows, but 4"):
        repair_orders(spark, mistyped_dir, tmp_path / "clean")
    assert not Store.open(spark, tmp_path / "clean").has(ORDERS)


def test_reorder_export_is_partitioned_by_supplier_and_replaced_on_rerun(
    spark, tmp_path
):
    suppliers = [(1, ' "А", Б'), (2, "Юг")]
    store_dir = write_store(
        tmp_path / "store", make_small_tables() | {"suppliers": suppliers}
    )

    def run_and_read_export(**options):
        supplier_reorder_plan(
            spark, store_dir, tmp_path / "out", date(2025, 4, 30), **options
        )
        export_dir = Path(
            resolve_current_exports_path(spark, tmp_path / "out").removeprefix("file:")
        )
        return sorted(
            (
                file.parent.name,
                row["supplier_name"],
                row["article"],
                int(row["reorder_units"]),
            )
            for file in export_dir.glob("*/*.csv")
            for row in csv.DictReader(file.read_text(encoding="utf-8").splitlines())
        )

    assert run_and_read_export() == [
        ("supplier=1", ' "А", Б', "A1", 1),
        ("supplier=2", "Юг", "A3", 91 + 71 + 5),
        *(
            ("supplier=unknown", "", *reorder)
            for reorder in [("A2", 15), ("A5", 3), ("A6", 2)]
        ),
    ]
    assert run_and_read_export(days=0, min_stock=0) == [
        ("supplier=2", "Юг", "A3", 40 + 71)
    ]
