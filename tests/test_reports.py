"""Tests for the standard reports against hand-computed results, and for their CSV export."""

import csv
from datetime import date, datetime, timedelta
from decimal import Decimal as D
from pathlib import Path

import pytest

from tests.stores import lines, order, product, make_small_tables, write_store
from tests.support import connect_duckdb, collect_rows, stopped_at
from tillworks.definitions import get_sql_definition
from tillworks.operators import reports
from tillworks.plans import reports as jobs
from tillworks.session import session_settings
from tillworks.sources.exports import run_history

END_OF_APRIL = date(2025, 4, 30)
YEAR_END = {"run_time": datetime(2026, 1, 1, 6), "as_of": date(2025, 12, 31)}


@pytest.fixture
def tables():
    return make_small_tables()


def read_export(export_dir):
    """Read an export with Python's csv module and return its distinct headers and its records."""
    headers, records = set(), []
    for path in sorted(Path(export_dir).glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            rows = list(csv.reader(file))
        headers.update(map(tuple, rows[:1]))
        records += rows[1:]
    return headers, records


def test_top_products(small):
    assert collect_rows(reports.top_products(small)) == [
        ("Мышь", "A3", "Аксессуары", 101, D("10100"), 5),
        ("Мини-ноутбук", "A2", "Ноутбуки", 15, D("150000"), 1),
        ("Ноутбук Про", "A1", "Ноутбуки", 4, D("200000"), 2),
        ("Кабель", "A4", "Аксессуары", 1, D("0.01"), 1),
    ]


def test_top_products_excludes_unknown_articles_before_limit(small):
    assert collect_rows(reports.top_products(small, n=3), "article") == [
        ("A3",),
        ("A2",),
        ("A1",),
    ]


def test_line_with_null_order_id_adds_to_units_but_not_order_count(store_of, tables):
    tables["order_items"].append((12, None, "A4", 3))
    top_rows = collect_rows(
        reports.top_products(store_of(**tables)), "article", "units", "order_count"
    )
    assert top_rows[2:] == [("A1", 4, 2), ("A4", 4, 1)]


def test_growth_is_relative_to_prior_cumulative_revenue(small):
    assert collect_rows(reports.revenue_by_month(small)) == [
        ("2025-01", 2, D("200000.01"), None, D("200000.01")),
        ("2025-03", 2, D("3000"), D("-98.50"), D("203000.01")),
        ("2025-04", 3, D("153100"), D("-24.58"), D("356100.01")),
        ("2025-05", 1, D("4000"), D("-98.88"), D("360100.01")),
    ]


def test_undated_sales_sort_first_and_are_excluded_from_running_total(store_of, tables):
    tables["store_orders"][1] = order("O2", "20.01.2025", 2, 2)
    assert collect_rows(reports.revenue_by_month(store_of(**tables)))[:2] == [
        (None, 1, D("50000"), None, D("0")),
        ("2025-01", 1, D("150000.01"), None, D("150000.01")),
    ]


def test_products_without_sales(store_of, tables):
    tables["products"].append(product(None))
    assert collect_rows(reports.products_without_sales(store_of(**tables))) == [
        ("A6", "Коврик", "Аксессуары", D("250"), 3),
        ("A5", "Чехол", None, D("500"), 2),
    ]


def test_products_without_sales_is_empty_when_any_line_has_null_article(
    store_of, tables
):
    tables["order_items"].append((12, "O1", None, 1))
    assert reports.products_without_sales(store_of(**tables)).isEmpty()


def test_all_products_are_unsold_when_order_items_is_empty(store_of, tables):
    tables["products"].append(product(None, "Ёлка"))
    unsold_df = reports.products_without_sales(store_of(**tables | {"order_items": []}))
    assert [row[0] for row in collect_rows(unsold_df)] == [
        None,
        "A4",
        "A6",
        "A2",
        "A3",
        "A1",
        "A5",
    ]


def test_client_segmentation_does_not_merge_clients_with_same_name(small):
    assert collect_rows(reports.client_segmentation(small)) == [
        (1, "Анна", 1, D("150000.01"), D("150000.01"), "VIP"),
        (5, "Глеб", 1, D("150000"), D("150000"), "Премиум"),
        (2, "Борис", 1, D("50000"), D("50000"), "Стандарт"),
        (3, "Вера", 4, D("10000"), D("2500"), "Стандарт"),
        (4, "Вера", 1, D("100"), D("100"), "Эконом"),
    ]


def test_discount_above_average_skips_null_discounts_and_categories(small):
    assert collect_rows(reports.discount_above_average(small)) == [
        ("A3", "Мышь", "Аксессуары", 15, D("7.5"), D("7.5")),
        ("A1", "Ноутбук Про", "Ноутбуки", 20, D("15"), D("5")),
    ]


def test_low_stock_includes_window_start_and_future_dated_orders(small):
    assert collect_rows(reports.low_stock(small, as_of=END_OF_APRIL)) == [
        ("Мышь", "A3", "Аксессуары", 0, "Юг", 91),
        ("Чехол", "A5", None, 2, None, 0),
        ("Коврик", "A6", "Аксессуары", 3, None, 0),
        ("Ноутбук Про", "A1", "Ноутбуки", 4, "Север", 0),
    ]


def test_unparseable_dates_are_excluded_from_recent_units(store_of, tables):
    tables["store_orders"][4] = order("O5", "2025-13-15", 3, 1)
    low_stock_df = reports.low_stock(store_of(**tables), as_of=END_OF_APRIL)
    assert collect_rows(low_stock_df, "article", "recent_units")[0] == ("A3", 61)


def test_low_stock_as_of_defaults_to_today(store_of, tables):
    tables["store_orders"][5] = order("O6", date.today().isoformat(), 3, 1)
    assert collect_rows(reports.low_stock(store_of(**tables)), "recent_units")[0] == (
        40,
    )


def test_loyal_clients_share_denominator_includes_all_lines(small):
    assert collect_rows(reports.loyal_clients(small)) == [
        (3, "Вера", 4, 100, D("78.13"), D("10000"), D("2500"))
    ]


def test_loyal_clients_requires_more_than_three_orders(store_of, tables):
    del tables["order_items"][7]
    assert reports.loyal_clients(store_of(**tables)).isEmpty()


def test_status_share_denominator_includes_all_orders(small):
    assert collect_rows(reports.order_status_stats(small)) == [
        (2, "Завершён", 4, D("44.44"), D("203000.01"), D("50750")),
        (1, "Новый", 3, D("33.33"), D("7100"), D("2366.67")),
    ]


def test_period_bounds_are_inclusive(small):
    orders_df = reports.orders_in_period(small, date(2025, 3, 31), date(2025, 4, 21))
    assert collect_rows(orders_df, "order_id") == [("O4",), ("O5",), ("O7",), ("O8",)]


def test_export_writes_headers_and_records_run_history(spark, small_dir, tmp_path):
    run_time = datetime(2026, 2, 3, 4, 5, 6)
    jobs.loyal_clients(spark, small_dir, tmp_path, run_time)
    assert read_export(tmp_path / "reports/loyal_clients_20260203_040506.csv") == (
        {
            (
                "Клиент",
                "Заказов",
                "Товаров",
                "% Товаров",
                "Сумма (Р)",
                "Ср. стоимость (Р)",
            )
        },
        [["Вера", "4", "100", "78.13", "10000.00", "2500.00"]],
    )
    assert collect_rows(run_history(spark, tmp_path)) == [(run_time, "loyal_clients")]


def test_multi_file_export_preserves_row_order(spark, sample_dir, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        report_df = jobs.low_stock(spark, sample_dir, tmp_path)
    (export_dir,) = tmp_path.glob("reports/low_stock_*.csv")
    headers, records = read_export(export_dir)
    assert len(list(export_dir.glob("part-*"))) > 1 and len(headers) == 1
    assert [tuple(record[:2]) for record in records] == collect_rows(
        report_df, "product_name", "article"
    )


def test_interrupted_batch_resumes_without_duplicates(spark, small_dir, tmp_path):
    # Interrupt first between an export and its history entry, then during the exports.
    with stopped_at(2, tmp_path / "run_history"):
        report_subset = jobs.REPORT_NAMES[:3]
        jobs.report_batch_export(
            spark, small_dir, tmp_path, names=report_subset, **YEAR_END
        )
    with stopped_at(1, tmp_path):
        jobs.report_batch_export(spark, small_dir, tmp_path, **YEAR_END)
    mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("reports/*.csv/part-*")
    }
    assert len(mtimes) == 3 and run_history(spark, tmp_path).count() == 1

    summary_df = jobs.report_batch_export(spark, small_dir, tmp_path, **YEAR_END)
    assert sorted(collect_rows(summary_df)) == sorted(
        (name, f"reports/{name}_20260101_060000.csv", row_count, 1)
        for name, row_count in zip(jobs.REPORT_NAMES, [4, 4, 2, 5, 2, 4, 1, 2])
    )
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())


def test_batch_exports_all_report_rows_in_order(spark, messy_dir, tmp_path):
    jobs.report_batch_export(spark, messy_dir, tmp_path, **YEAR_END)
    for name, headings in jobs.HEADINGS.items():
        expected = (
            connect_duckdb(messy_dir)
            .sql(get_sql_definition(name))
            .select(*headings)
            .fetchall()
        )
        headers, records = read_export(tmp_path / f"reports/{name}_20260101_060000.csv")
        assert headers == {tuple(headings.values())}
        assert records == [
            ["" if value is None else str(value) for value in row] for row in expected
        ]


def test_single_report_batch_appends_to_run_history(spark, small_dir, tmp_path):
    for hour in (6, 7):
        summary_df = jobs.report_batch_export(
            spark, small_dir, tmp_path, datetime(2026, 1, 1, hour), ["low_stock"]
        )
        assert collect_rows(summary_df, "report", "history_entries") == [
            ("low_stock", 1)
        ]
    assert run_history(spark, tmp_path).count() == 2


def test_batch_run_time_defaults_to_now_and_as_of_to_today(spark, small_dir, tmp_path):
    ages = {"recent": 29, "old": 32}
    other_dir = write_store(
        tmp_path / "other",
        {
            "products": [product("A", stock=0)],
            "store_orders": [
                order(key, str(date.today() - timedelta(ages[key]))) for key in ages
            ],
            "order_items": lines(("recent", "A", 3), ("old", "A", 50)),
        },
    )
    out_dir = tmp_path / "out"
    previous_run_time = datetime.now() - timedelta(seconds=1)
    jobs.report_batch_export(
        spark, small_dir, out_dir, previous_run_time, ["low_stock"]
    )
    with pytest.raises(FileExistsError, match="other inputs"):
        jobs.report_batch_export(
            spark, other_dir, out_dir, previous_run_time, ["low_stock"]
        )
    (export,) = jobs.report_batch_export(
        spark, other_dir, out_dir, names=["low_stock"]
    ).collect()
    assert read_export(out_dir / export.path)[1] == [["Товар", "A", "", "0", "", "3"]]


def test_unknown_report_raises_before_writing_output(spark, small_dir, tmp_path):
    with pytest.raises(ValueError, match="best_guess"):
        jobs.report_batch_export(
            spark, small_dir, tmp_path, names=["low_stock", "best_guess"]
        )
    assert not list(tmp_path.iterdir())
