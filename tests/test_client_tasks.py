"""Test that the number of clients per task stays bounded without changing the results."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from tests.stores import lines, order, product, write_store
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    collect_rows,
)
from tests.test_task_sizes import ROWS_PER_TASK, get_partition_sizes
from tillworks import Store
from tillworks.definitions import get_sql_definition
from tillworks.operators import clients, reports
from tillworks.scaling import joins
from tillworks.sources.scratch import materialize

NUM_CLIENTS = 500
NUM_ORDERS = 3000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a store with four orders per client, one hot key, and null or unknown user IDs."""
    buyers = [*range(NUM_CLIENTS)] * 4 + [None, NUM_CLIENTS] * 50
    buyers += [7] * (NUM_ORDERS - len(buyers))
    tables = {
        "store_users": [
            (n, f"Клиент {n % 90}", f"client{n}", 3) for n in range(NUM_CLIENTS)
        ],
        "products": [product(f"A{n}", price=f"{n * 731}.15") for n in range(10)],
        "store_orders": [
            order(f"O{n}", f"{2024 + n % 7 // 4}-{n % 9 + 1:02}-{n % 28 + 1:02}", buyer)
            for n, buyer in enumerate(buyers)
        ],
        "order_items": lines(
            *((f"O{n % NUM_ORDERS}", f"A{n % 11}", n % 13 - 2) for n in range(4000))
        ),
    }
    return write_store(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture
def crowded(spark, crowded_dir):
    return Store.open(spark, crowded_dir)


def assert_partitioned_by_client(plan):
    shuffles = re.findall(
        r"Exchange hashpartitioning\(user_id#.*, (\d+)\), (\w+)", plan
    )
    assert {origin for _, origin in shuffles} == {"REPARTITION_BY_NUM"}
    assert (
        min(int(num_partitions) for num_partitions, _ in shuffles)
        >= NUM_ORDERS / ROWS_PER_TASK
    )
    assert "Broadcast" not in plan


@pytest.mark.parametrize("hot_rows", [0, 100])
def test_subtotals_match_plain_aggregation_and_split_hot_key(spark, hot_rows):
    row_id = col("id")
    key = when(row_id % 300 < hot_rows, -1).otherwise(nullif(row_id % 700, lit(0)))
    df = spark.range(3000, numPartitions=10).withColumns(
        {"key": key, "kind": row_id % 3}
    )
    subtotals = joins.BalancedGroups(df, "key").subtotals(df, "kind", id=F.sum)
    expected = df.dropna(subset="key").groupBy("key", "kind").sum("id")
    assert_same_rows(
        collect_rows(subtotals.groupBy("key", "kind").sum("id")), collect_rows(expected)
    )
    key_partitions = collect_rows(subtotals, "key", spark_partition_id())
    assert len(set(key_partitions)) == len({key for key, _ in key_partitions})
    assert sum(key == -1 for key, _ in key_partitions) == (10 * 3 if hot_rows else 0)
    assert max(get_partition_sizes(subtotals)) < 1.5 * ROWS_PER_TASK


def test_segment_migration_partitions_by_client(crowded, crowded_dir, capsys):
    migrations = clients.client_segment_migration(crowded, 2025)
    assert_matches_sql(
        migrations, crowded_dir, get_sql_definition("client_segment_migration")
    )
    assert_partitioned_by_client(get_final_plan(migrations, capsys))


def test_loyal_clients_aggregate_and_sort_in_bounded_partitions(
    crowded, crowded_dir, capsys
):
    loyal_df = reports.loyal_clients(crowded)
    assert_matches_sql(
        loyal_df, crowded_dir, get_sql_definition("loyal_clients"), ordered=True
    )
    assert_partitioned_by_client(get_final_plan(loyal_df, capsys))
    sizes = get_partition_sizes(loyal_df)
    assert max(sizes) <= ROWS_PER_TASK < sum(sizes)


def test_cohorts_partition_by_client_and_count_hot_key_once(
    crowded, crowded_dir, capsys
):
    cohorts = clients.client_cohort_retention(crowded)
    assert_matches_sql(
        cohorts, crowded_dir, get_sql_definition("client_cohort_retention")
    )
    assert_partitioned_by_client(get_final_plan(cohorts, capsys))


def test_rfm_scores_partition_by_client(crowded, crowded_dir, capsys, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_final_plan(df, capsys))
        return materialize(df)

    monkeypatch.setattr(clients, "materialize", materialize_spy)
    scores = clients.client_rfm_scores(crowded, date(2025, 12, 31))
    assert_matches_sql(scores, crowded_dir, get_sql_definition("client_rfm_scores"))
    assert_partitioned_by_client(*plans)


def test_client_segments_aggregate_and_sort_in_bounded_partitions(
    crowded, crowded_dir, capsys
):
    segments = reports.client_segmentation(crowded)
    assert_matches_sql(
        segments, crowded_dir, get_sql_definition("client_segmentation"), ordered=True
    )
    assert_partitioned_by_client(get_final_plan(segments, capsys))
    sizes = get_partition_sizes(segments)
    assert max(sizes) <= ROWS_PER_TASK < sum(sizes)
