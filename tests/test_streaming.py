"""Tests that streaming jobs converge to the batch result despite out-of-order data and restarts."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.stores import NOON, change, entry, order, product, write_rows
from tests.support import collect_rows
from tillworks import Store
from tillworks.plans import streams
from tillworks.sources.schema import ORDER_ITEMS
from tillworks.sources.tables import StoredTable
from tillworks.streaming import changes, sales
from tillworks.streaming.runner import read_stream

STREAMED_TABLES = {
    streams.stream_apply_product_changes: ["product_changes"],
    streams.stream_change_validation: ["product_changes"],
    streams.stream_low_stock_alerts: ["product_changes"],
    streams.stream_top_products: ["order_items"],
    streams.stream_client_segments: ["order_items"],
    streams.stream_daily_revenue: ["order_items", "store_orders"],
    streams.stream_audit_activity: ["product_logs"],
    streams.stream_editor_sessions: ["product_logs"],
}


class StreamHarness:
    """Writes a store's input files incrementally and runs a streaming job over the new data."""

    def __init__(self, spark, base_dir, job, **tables):
        self.spark, self.job = spark, job
        self.store_dir = base_dir / "store"
        self.output_dir = base_dir / "output"
        self.files = 0
        self.deliver(**tables)

    def deliver(self, **tables):
        for name, rows in tables.items():
            self.files += 1
            write_rows(
                self.store_dir / f"{name}.parquet" / f"{self.files}.parquet", name, rows
            )

    def catch_up(self, **tables):
        self.deliver(**tables)
        return self.job(self.spark, self.store_dir, self.output_dir, files_per_batch=1)


def test_late_delete_reevaluates_subsequent_changes(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        streams.stream_apply_product_changes,
        products=[product("A"), product("B")],
    )
    initial_df = harness.catch_up(
        product_changes=[change(5, "update", "A"), change(6, "insert", "B")]
    )
    assert sorted(collect_rows(initial_df, "article", "last_seq")) == [
        ("A", 5),
        ("B", None),
    ]
    updated_df = harness.catch_up(
        product_changes=[change(1, "delete", "A"), change(2, "delete", "B")]
    )
    assert collect_rows(updated_df, "article", "last_seq") == [("B", 6)]


@pytest.mark.parametrize(
    "job, step, rows",
    [
        (streams.stream_apply_product_changes, "decisive_changes", 2),
        (streams.stream_low_stock_alerts, "with_previous_stock", 1),
    ],
)
def test_in_order_change_does_not_replay_history(
    spark, tmp_path, monkeypatch, job, step, rows
):
    harness = StreamHarness(spark, tmp_path, job, products=[product("A")])
    harness.catch_up(product_changes=[change(seq, "update", "A") for seq in range(500)])
    row_counts, operator = [], getattr(changes, step)

    def operator_spy(*tables):
        row_counts.append(tables[-1].count())
        return operator(*tables)

    monkeypatch.setattr(changes, step, operator_spy)
    result = harness.catch_up(product_changes=[change(500, "update", "A", stock=1)])
    assert row_counts == [rows] and collect_rows(result, "stock") == [(1,)]


def test_late_stock_update_retracts_alert(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, streams.stream_low_stock_alerts, products=[product("A")]
    )
    initial_df = harness.catch_up(product_changes=[change(9, "update", "A", stock=1)])
    assert collect_rows(initial_df, "seq", "previous_stock") == [(9, 10)]
    updated_df = harness.catch_up(product_changes=[change(4, "update", "A", stock=4)])
    assert collect_rows(updated_df, "seq", "previous_stock") == [(4, 10)]


def test_late_entry_merges_sessions_at_exact_gap_boundary(spark, tmp_path):
    def entry_at(minutes):
        return entry(minutes, time=NOON + timedelta(minutes=minutes), user="Анна")

    harness = StreamHarness(spark, tmp_path, streams.stream_editor_sessions)
    assert (
        harness.catch_up(
            product_logs=[
                entry_at(0),
                entry_at(20),
                entry_at(80),
                entry_at(100),
                entry_at(131),
            ]
        ).count()
        == 3
    )
    merged_df = harness.catch_up(product_logs=[entry_at(50)])
    assert sorted(collect_rows(merged_df, "session_start", "entry_count")) == [
        (NOON, 5),
        (NOON + timedelta(minutes=131), 1),
    ]


def test_order_item_is_counted_after_its_order_arrives(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, streams.stream_daily_revenue, products=[product("A")]
    )
    assert harness.catch_up(
        order_items=[(1, "O1", "A", 2)], store_orders=[order("O2")]
    ).isEmpty()
    daily_revenue = harness.catch_up(store_orders=[order("O1")])
    assert collect_rows(daily_revenue, "order_count", "units", "revenue") == [
        (1, 2, Decimal(200))
    ]


def test_running_leaderboard_updates_top_product_after_return(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        streams.stream_top_products,
        products=[product("A"), product("B")],
        order_items=[(1, "O1", "A", 5), (2, "O1", "B", 3)],
    )
    store = Store.open(spark, harness.store_dir)
    query = sales.maintain_leaderboard(
        read_stream(store, ORDER_ITEMS),
        store.products,
        harness.output_dir,
        n=1,
        every="1 second",
    )

    def get_top_product():
        query.processAllAvailable()
        leaderboard = StoredTable(
            spark, harness.output_dir / sales.LEADERBOARD_TABLE
        ).read()
        return collect_rows(leaderboard, "article", "units")

    try:
        assert get_top_product() == [("A", 5)]
        returns_df = spark.createDataFrame([(3, "O2", "A", -4)], ORDER_ITEMS.schema())
        returns_df.write.mode("append").parquet(store.paths[ORDER_ITEMS.name][0])
        query.processAllAvailable()
        assert get_top_product() == [("B", 3)]
    finally:
        query.stop()
