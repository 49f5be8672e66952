"""The orders that one task holds do not grow with the store, and no result depends on that."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from tests.stores import lines, order, product
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    collect_rows,
)
from tests.test_streaming import StreamHarness
from tillworks import year_review
from tillworks.definitions import list_sql_jobs, get_sql_definition
from tillworks.operators.quality import orphan_references
from tillworks.operators.reports import low_stock
from tillworks.operators.sales import order_sales
from tillworks.plans import clients, reports, sales, streams
from tillworks.scaling import joins
from tillworks.session import session_settings
from tillworks.sources import tables
from tillworks.sources.scratch import materialize

ROWS_PER_TASK = 200

JOBS = [
    year_review.report_batch_export,
    year_review.store_day_close,
    sales.approx_order_value_quantiles,
    year_review.client_segment_migration,
    reports.loyal_clients,
    reports.order_status_stats,
    reports.revenue_by_month,
    clients.client_cohort_retention,
    year_review.client_rfm_scores,
    reports.client_segmentation,
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)


def get_partition_sizes(rows):
    return [
        size
        for (size,) in collect_rows(rows.groupBy(spark_partition_id()).count(), "count")
    ]


def test_totals_equal_a_plain_aggregation_and_hot_keys_are_summed_first(spark, capsys):
    number = col("id")
    key = when(number % 3 == 0, 7).when(number % 3 == 1, number % 700)
    rows = spark.range(3000).select(
        key.alias("key"), "id", nullif(key % 5, lit(0)).alias("n")
    )
    plain = rows.dropna(subset="key").groupBy("key").agg(F.max("id"), F.sum("n"))
    groups = joins.BalancedGroups(rows, "key")
    totals = groups.totals(rows, id=F.max, n=F.sum)
    assert_same_rows(collect_rows(totals), collect_rows(plain))
    assert_same_rows(collect_rows(groups.totals(rows)), collect_rows(plain, "key"))
    assert max(get_partition_sizes(totals)) < ROWS_PER_TASK
    assert "Union" in get_final_plan(totals, capsys)


def test_the_revenue_stream_deals_out_the_orders_of_a_large_batch(
    spark, tmp_path, monkeypatch
):
    sizes = []

    def noted(rows):
        sizes.append(get_partition_sizes(rows))
        return materialize(rows)

    orders = [order(f"O{n}", f"2025-01-{n % 28 + 1:02}") for n in range(900)]
    items = lines(
        *((f"O{n * (n % 3 != 0)}", f"A{n % 11}", n % 5 - 1) for n in range(1000))
    )
    products = [product(f"A{n}") for n in range(10)]
    arrivals = StreamHarness(
        spark, tmp_path, streams.stream_daily_revenue, products=products
    )
    monkeypatch.setattr("tillworks.streaming.sales.materialize", noted)
    for half in range(2):
        days = arrivals.catch_up(
            store_orders=orders[half::2], order_items=items[1 - half :: 2]
        )
        assert max(sizes[-1]) < ROWS_PER_TASK < sum(sizes[-1])
    assert_matches_sql(
        days, arrivals.store_dir, get_sql_definition("stream_daily_revenue")
    )


def test_each_bucket_of_a_keyed_table_has_its_own_writing_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BUCKET_BYTES", 4000)
    rows = spark.range(5000)
    table = tables.get_or_create_keyed_table(rows, str(tmp_path), "id")
    writers = [
        file.name.split("-")[1] for file in tmp_path.glob("*/bucket=*/*.parquet")
    ]
    assert len(set(writers)) == len(writers) > 1
    assert_same_rows(collect_rows(table.read()), collect_rows(rows))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_deal_out_their_orders_and_keep_their_rows(
    spark, messy_dir, monkeypatch, job
):
    sizes = []

    def noted(*arguments):
        sizes.extend(get_partition_sizes(sold := order_sales(*arguments)))
        return sold

    for user in (
        "operators.clients",
        "operators.estimates",
        "operators.reports",
        "plans.reports",
    ):
        monkeypatch.setattr(f"tillworks.{user}.order_sales", noted)
    result = job(spark, messy_dir)
    monkeypatch.undo()
    assert max(sizes) < min(ROWS_PER_TASK, sum(sizes) / 2)
    if job.__name__ in list_sql_jobs():
        assert_matches_sql(result, messy_dir, get_sql_definition(job.__name__))
    else:
        assert_same_rows(collect_rows(result), collect_rows(job(spark, messy_dir)))


def test_recent_demand_is_found_without_sorting_the_lines(
    spark, messy, monkeypatch, capsys
):
    as_of = date(2025, 6, 1)
    with session_settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(result := low_stock(messy, as_of=as_of), capsys)
    monkeypatch.undo()
    assert not re.search(r"Sort \[order_id", plan)
    assert any(units for (units,) in collect_rows(result, "recent_units"))
    assert_same_rows(collect_rows(result), collect_rows(low_stock(messy, as_of=as_of)))


def test_references_are_checked_without_sorting_the_lines(
    spark, messy, messy_dir, capsys
):
    with session_settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(orphans := orphan_references(messy), capsys)
    assert not re.search(r"Sort \[(order_id|article)", plan)
    assert_matches_sql(orphans, messy_dir, get_sql_definition("orphan_references"))
