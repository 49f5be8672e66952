"""Test merging product changes into the catalog and publishing the results."""

from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.stores import NOON, change, entry, product, write_rows, write_store
from tests.support import assert_matches_sql, collect_rows, stopped_at
from tillworks import Store
from tillworks.definitions import get_sql_definition
from tillworks.operators import audit, changes
from tillworks.plans import changes as jobs
from tillworks.sources.schema import PRODUCT_CHANGES, PRODUCTS, REJECTED_CHANGES
from tillworks.sources.tables import StoredTable

CHANGE_STEPS = st.tuples(
    st.sampled_from(["insert", "update", "delete", "rename"]),
    st.sampled_from(["A", "A", "B", "C", None]),
    st.sampled_from([1, 2, 3, -1, None]),
)


def apply_changes_sequentially(stocks, steps):
    """Apply changes in order and return final stock levels, rejection reasons and audit details."""
    stocks, rejections, details = dict(stocks), {}, []
    for seq, (change_type, article, stock) in enumerate(steps):
        if change_type == "rename":
            rejections[seq] = "unknown_type"
        elif article is None or (change_type != "delete" and stock is None):
            rejections[seq] = "missing_value"
        elif change_type != "delete" and stock < 0:
            rejections[seq] = "out_of_range"
        elif (change_type == "insert") == (article in stocks):
            rejections[seq] = (
                "article_exists" if change_type == "insert" else "article_unknown"
            )
        else:
            old_stock = stocks.pop(article, None)
            stock_changed = change_type == "update" and old_stock != stock
            details.append(
                f"Количество: {old_stock} → {stock}\n" if stock_changed else ""
            )
            if change_type != "delete":
                stocks[article] = stock
    return stocks, rejections, details


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(CHANGE_STEPS, min_size=40, max_size=150))
def test_batch_merge_matches_applying_changes_sequentially(store_of, steps):
    rows = [
        change(seq, op, key, stock=stock) for seq, (op, key, stock) in enumerate(steps)
    ]
    store = store_of(
        products=[product("A", stock=1)],
        product_changes=rows[::-1] + rows[::3],
        product_logs=[entry(70)],
    )
    merge = changes.merge_changes(store.products, store.product_changes)

    stocks, rejections, details = apply_changes_sequentially({"A": 1}, steps)
    assert sorted(collect_rows(merge.products(), "article", "stock")) == sorted(
        stocks.items()
    )
    assert sorted(collect_rows(merge.rejected(), "seq", "reason")) == sorted(
        rejections.items()
    )
    audit_rows = collect_rows(merge.audit(store.product_logs), "log_id", "details")
    assert sorted(audit_rows) == list(enumerate(details, 71))


def test_each_accepted_change_is_logged_once_as_diff_from_previous_state(store_of):
    store = store_of(
        products=[product("A", "Мышь", "100", 0, discount=5)],
        product_changes=[
            change(1, "update", "A", "Борис", name="Мышь", price="120.5", stock=8),
            change(
                2, "update", "A", name="Мышь", price="120.5", stock=8, supplier_id=7
            ),
            change(3, "update", "A", name="Сбой", price="-1"),
            change(4, "delete", "A", action_time=NOON.replace(microsecond=999_999)),
            change(5, "insert", "A", name="Новая"),
        ],
    )
    audit_df = changes.merge_changes(store.products, store.product_changes).audit(
        store.product_logs
    )
    expected_diff = "Цена: 100.0 → 120.5\nСкидка: 5 → None\nКоличество: 0 → 8\n"
    assert sorted(collect_rows(audit_df)) == [
        (1, "Изменение", "A", "Мышь", "Борис", expected_diff, NOON),
        (2, "Изменение", "A", "Мышь", "Анна", "", NOON),
        (3, "Удаление", "A", "Мышь", "Анна", "", NOON),
        (4, "Добавление", "A", "Новая", "Анна", "", NOON),
    ]


def test_audit_history_orders_appended_entries_by_id_not_time(spark, small):
    entries = spark.createDataFrame(
        [
            (seq, "Удаление", "A1", "Товар", "Анна", datetime(2026, 1, 9 - seq))
            for seq in (5, 1, 3)
        ],
        "seq long, action string, article string, product_name string, user_name string, "
        "action_time timestamp_ntz",
    )
    history = audit.audit_history(changes.append_audit(small.product_logs, entries))
    assert collect_rows(history, "position", "log_id", "details", "action_time") == [
        (1, 3, "", datetime(2026, 1, 4)),
        (2, 2, "", datetime(2026, 1, 6)),
        (3, 1, "", datetime(2026, 1, 8)),
    ]


def test_publishing_catalog_audit_and_rejects_is_atomic_and_idempotent(
    spark, messy_dir, tmp_path
):
    input_snapshot = {path: path.read_bytes() for path in Path(messy_dir).iterdir()}
    with stopped_at(1, tmp_path):
        jobs.apply_product_changes(spark, messy_dir, tmp_path)
    assert not Store.open(spark, tmp_path).has(PRODUCTS)

    for _ in range(2):
        merged = jobs.apply_product_changes(spark, messy_dir, tmp_path)
        assert_matches_sql(
            merged, messy_dir, get_sql_definition("apply_product_changes")
        )
    published = Store.open(spark, tmp_path)
    full_log_sql = (
        f"FROM product_logs UNION ALL FROM ({get_sql_definition('append_audit')})"
    )
    assert_matches_sql(published.product_logs, messy_dir, full_log_sql)
    reasons_sql = (
        f"SELECT seq, reason FROM ({get_sql_definition('rejected_product_changes')})"
    )
    rejected_rows_sql = (
        f"SELECT DISTINCT * FROM product_changes JOIN ({reasons_sql}) USING (seq)"
    )
    assert_matches_sql(published.table(REJECTED_CHANGES), messy_dir, rejected_rows_sql)
    assert input_snapshot == {
        path: path.read_bytes() for path in Path(messy_dir).iterdir()
    }


def test_published_store_is_valid_input_for_next_batch(spark, small_dir, tmp_path):
    batches = [
        (jobs.insert_products, [change(1, "insert", "A7"), change(2, "insert", "A1")]),
        (jobs.update_products, [change(3, "update", "A7", "Борис", stock=2)]),
        (jobs.delete_products, [change(4, "delete", "A3"), change(5, "delete", "A3")]),
    ]
    store_dir = small_dir
    for batch_id, (job, rows) in enumerate(batches):
        write_rows(tmp_path / f"batch{batch_id}.parquet", PRODUCT_CHANGES.name, rows)
        job(
            spark,
            store_dir,
            tmp_path / f"v{batch_id}",
            tmp_path / f"batch{batch_id}.parquet",
        )
        store_dir = tmp_path / f"v{batch_id}"

    store = Store.open(spark, store_dir)
    assert sorted(collect_rows(store.products, "article")) == [
        (f"A{n}",) for n in (1, 2, 4, 5, 6, 7)
    ]
    assert sorted(collect_rows(store.product_logs.drop("action_time"))) == [
        (1, "Добавление", "A7", "Товар", "Анна", ""),
        (2, "Изменение", "A7", "Товар", "Борис", "Количество: 10 → 2\n"),
        (3, "Удаление", "A3", "Мышь", "Анна", ""),
    ]
    assert collect_rows(store.table(REJECTED_CHANGES), "seq", "reason") == [
        (5, "article_unknown")
    ]
    assert store.order_items.count() == 11


def test_merge_rejects_output_dir_used_by_another_merge(spark, small_dir, tmp_path):
    jobs.insert_products(spark, small_dir, tmp_path)
    with pytest.raises(FileExistsError):
        jobs.delete_products(spark, small_dir, tmp_path)


def test_merge_does_not_overwrite_its_input(spark, tmp_path):
    store_dir = write_store(tmp_path, {"products": [product("A")]})
    with pytest.raises(FileExistsError):
        jobs.delete_products(spark, store_dir, store_dir)


def test_append_audit_is_idempotent(spark, messy_dir, tmp_path):
    with stopped_at(1, tmp_path):
        jobs.append_audit(spark, messy_dir, tmp_path)
    for _ in range(2):
        jobs.append_audit(spark, messy_dir, tmp_path)
    full_log_sql = (
        f"FROM product_logs UNION ALL FROM ({get_sql_definition('append_audit')})"
    )
    assert_matches_sql(
        Store.open(spark, tmp_path).product_logs, messy_dir, full_log_sql
    )
    files = Store.open(spark, tmp_path).product_logs.inputFiles()
    new_files = [file for file in files if str(tmp_path) in file]
    assert_matches_sql(
        spark.read.parquet(*new_files), messy_dir, get_sql_definition("append_audit")
    )


@pytest.mark.parametrize("job", [jobs.apply_product_changes, jobs.append_audit])
def test_rerun_fails_when_change_feed_has_new_files(spark, small_dir, tmp_path, job):
    write_rows(
        tmp_path / "feed/1.parquet", PRODUCT_CHANGES.name, [change(1, "insert", "A7")]
    )
    job(spark, small_dir, tmp_path / "out", tmp_path / "feed")
    write_rows(
        tmp_path / "feed/2.parquet", PRODUCT_CHANGES.name, [change(2, "insert", "A8")]
    )
    with pytest.raises(FileExistsError, match="other inputs"):
        job(spark, small_dir, tmp_path / "out", tmp_path / "feed")


def test_valid_batch_reports_row_counts_for_every_table(spark, small_dir, tmp_path):
    write_rows(
        tmp_path / "feed.parquet", PRODUCT_CHANGES.name, [change(1, "insert", "A7")]
    )
    row_counts = jobs.save_changes(
        spark, small_dir, changes_path=tmp_path / "feed.parquet"
    )
    expected = [("products", 6, 7), ("product_logs", 0, 1), ("rejected_changes", 0, 0)]
    assert collect_rows(row_counts) == expected


def test_rejected_changes_are_written_with_full_schema(spark, messy_dir, tmp_path):
    jobs.rejected_product_changes(spark, messy_dir, tmp_path)
    assert StoredTable(spark, tmp_path).read().schema == REJECTED_CHANGES.schema()
