"""The lines of a best seller are spread over tasks, and no result depends on that."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support import assert_matches_sql, assert_same_rows, collect_rows
from tillworks import year_review
from tillworks.definitions import list_sql_jobs, get_sql_definition
from tillworks.plans import clients, reports, sales, streams
from tillworks.scaling import joins

JOBS = [
    sales.revenue_reconciliation,
    streams.stream_client_segments,
    streams.stream_daily_revenue,
    sales.frequent_bundles,
    sales.order_totals,
    sales.products_bought_together,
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
    sales.sales_line_facts,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_spread_best_sellers_and_keep_their_rows(
    spark, messy, messy_dir, monkeypatch, job
):
    spread, hot_keys = {}, joins.hot_keys

    def noted(rows, key):
        spread.update(found := hot_keys(rows, key))
        return found

    with monkeypatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_TASK", messy.order_items.count() // 4)
        patch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        patch.setattr(joins, "hot_keys", noted)
        result = job(spark, messy_dir)
    assert spread
    if job.__name__ in list_sql_jobs():
        assert_matches_sql(result, messy_dir, get_sql_definition(job.__name__))
    else:
        assert_same_rows(collect_rows(result), collect_rows(job(spark, messy_dir)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_no_task_gets_a_whole_hot_or_null_key(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    number = col("id")
    key = when(number % 3 == 0, 7).when(number % 3 == 1, number % 400)
    rows = spark.range(6000).withColumn("key", key)
    lookup = spark.range(310).select((number % 300).alias("key"), number.alias("value"))
    joined = joins.balanced_join(rows, lookup, "key", how, by="id")
    assert_same_rows(collect_rows(joined), collect_rows(rows.join(lookup, "key", how)))
    assert max(collect_rows(joined.groupBy(spark_partition_id()).count(), "count")) < (
        1500,
    )
