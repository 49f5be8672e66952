"""Tests that the skew-handling utilities match their naive, single-task equivalents."""

import random
from fractions import Fraction
from itertools import combinations
from math import ceil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    spark_partition_id,
)

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_final_plan,
    collect_rows,
)
from tillworks.scaling import ordering
from tillworks.scaling.components import connected_components
from tillworks.scaling.copies import STRETCH, replicate_rows
from tillworks.scaling.joins import MAX_BROADCAST_ROWS, broadcast_if_small, skew_join
from tillworks.scaling.ordering import SlicedWindow
from tillworks.scaling.pairs import (
    BLOCK_SIZE,
    pairs_across_linked_groups,
    pairs_within_groups,
)
from tillworks.session import session_settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a DataFrame with one key on half the rows, nulls in key/day/value and an outlier id."""
    rng = random.Random(3)
    keys = ["hot"] * 300 + [None] * 60 + [f"k{n}" for n in range(240)]
    ids = [*range(5000), 2**62]
    rows = [
        (
            rng.choice(keys),
            rng.choice([None, 1, 1, 2]),
            n,
            rng.choice([None] * 30 + [-4, 7]),
        )
        for n in ids
    ]
    return spark.createDataFrame(
        rows, "key string, day int, id long, value long"
    ).cache()


@pytest.mark.parametrize("groups", [["key"], []])
@pytest.mark.parametrize("sampled_from", ["true", "id % 50 = 0 AND id < 900", "false"])
def test_sliced_scan_matches_window_for_any_slice_boundaries(
    skewed, groups, sampled_from
):
    actual_df = SlicedWindow(skewed.filter(sampled_from), groups, ["day", "id"]).scan(
        skewed,
        earlier=ordering.count_before(),
        before=ordering.sum_before("value"),
        after=ordering.sum_after("value"),
        previous=ordering.last_before("value"),
        next=ordering.first_after("value"),
    )
    window = Window.partitionBy(*groups).rowsBetween(Window.unboundedPreceding, -1)
    preceding = window.orderBy("day", "id")
    following = window.orderBy(desc("day"), desc("id"))
    expected_df = skewed.select(
        "*",
        count("*").over(preceding),
        *(coalesce(F.sum("value").over(w), lit(0)) for w in (preceding, following)),
        *(last("value", ignorenulls=True).over(w) for w in (preceding, following)),
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_sliced_scan_distributes_hot_key_across_partitions(spark, skewed):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        scanned_df = SlicedWindow(skewed, ["key"], ["id"]).scan(
            skewed, n=ordering.count_before()
        )
        rows = collect_rows(scanned_df, "key", "n", spark_partition_id())
    partition_ids = [partition_id for key, _, partition_id in rows if key == "hot"]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


def test_sliced_scan_handles_thousands_of_shuffle_partitions(spark):
    df = spark.range(30_000, numPartitions=2)
    with session_settings(spark, {"spark.sql.shuffle.partitions": 5000}):
        scanned_df = SlicedWindow(df, [], ["id"]).scan(
            df, earlier=ordering.count_before()
        )
        assert sorted(collect_rows(scanned_df)) == [(n, n) for n in range(30_000)]


def test_exact_quantiles_count_duplicates_and_skip_nulls(skewed):
    df = skewed.select("key", (col("id") % 97 * col("day")).alias("x"))
    values_by_key = {}
    for key, value in collect_rows(df.dropna(subset="x")):
        values_by_key.setdefault(key, []).append(value)
    quantiles = {"median": Fraction(1, 2), "high": Fraction(9, 10)}
    expected = [
        (key, *(sorted(values)[ceil(len(values) * q) - 1] for q in quantiles.values()))
        for key, values in values_by_key.items()
    ]
    assert_same_rows(
        collect_rows(ordering.exact_quantiles(df, ["key"], "x", quantiles)), expected
    )


def test_skew_join_splits_hot_key_when_joining_aggregate(spark, skewed, capsys):
    counts_df = skewed.groupBy("key").count()
    with session_settings(spark, LARGE_DATA_CONF):
        assert "skew=true" not in get_final_plan(skewed.join(counts_df, "key"), capsys)
        joined_df = skew_join(skewed, counts_df, ["key"])
        assert "skew=true" in get_final_plan(joined_df, capsys)
        assert joined_df.count() == skewed.count()


def test_aggregate_is_broadcast_only_within_row_threshold(spark, skewed, capsys):
    def get_join_plan(max_rows):
        counts_df = broadcast_if_small(skewed.groupBy("key").count(), max_rows)
        return get_final_plan(skew_join(skewed, counts_df, ["key"]), capsys)

    with session_settings(spark, LARGE_DATA_CONF):
        assert "Broadcast" in get_join_plan(MAX_BROADCAST_ROWS)
        assert "Broadcast" not in get_join_plan(MAX_BROADCAST_ROWS + 1)


def test_pairs_within_groups_emits_each_pair_once_across_blocks(spark):
    sizes = {1: 1, 2: 2, 3: BLOCK_SIZE, 4: 2 * BLOCK_SIZE + 5}
    members_df = spark.createDataFrame(
        [(group, size, n) for group, size in sizes.items() for n in range(size)],
        "group long, size long, member long",
    )
    expected = [
        (group, *pair)
        for group in sizes
        for pair in combinations(range(sizes[group]), 2)
    ]
    assert sorted(collect_rows(pairs_within_groups(members_df))) == expected


def test_pairs_across_linked_groups_emits_each_pair_once(spark):
    groups = {
        "big": range(2 * BLOCK_SIZE + 5),
        "small": range(1000, 1003),
        "apart": [2000, 2001],
    }
    members_df = spark.createDataFrame(
        [(name, len(group), n) for name, group in groups.items() for n in group],
        "group string, size long, member long",
    )
    links_df = spark.createDataFrame(
        [("big", "big", 0), ("small", "big", 1)], ["group", "other", "n"]
    )
    expected = [(*pair, 0) for pair in combinations(groups["big"], 2)]
    expected += [(low, high, 1) for low in groups["big"] for high in groups["small"]]
    assert sorted(
        collect_rows(pairs_across_linked_groups(links_df, members_df))
    ) == sorted(expected)


def test_replicated_rows_are_indexed_consecutively_across_chunks(spark):
    counts = [1, STRETCH, 2 * STRETCH + 1]
    replicated_df = replicate_rows(
        spark.createDataFrame(zip(counts), "n long"), "n", "copy"
    )
    assert sorted(collect_rows(replicated_df)) == [
        (n, index) for n in counts for index in range(n)
    ]


def test_connected_components_on_chain_star_and_pair(spark):
    chain = [(n, n + 1) for n in range(500)]
    star = [(1000, n) for n in range(1001, 1400)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (2001, 2000), (2000, 2001), (7, 7), (-1, -1)]
    )
    components = {}
    for node, component in collect_rows(connected_components(edges_df.toDF("a", "b"))):
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        list(range(501)),
        list(range(1000, 1400)),
        [2000, 2001],
    ]
