"""Test that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, when

from tests.support import assert_same_rows, connect_duckdb, collect_rows
from tillworks import Store
from tillworks.definitions import with_shared_ctes
from tillworks.operators import estimates
from tillworks.plans import clients, sales


@pytest.fixture(params=["messy", "large"])
def store_dir(request, messy_dir, data_dir):
    """Return a store directory. The large store's cardinality exceeds the sketch capacity."""
    return messy_dir if request.param == "messy" else str(data_dir / "sf0.1")


def exact(store_dir, query):
    return connect_duckdb(store_dir).sql(with_shared_ctes(query)).fetchall()


def assert_close(errors_and_sizes):
    assert all(error <= max(0.15 * size, 3) for error, size in errors_and_sizes)
    num_within_tolerance = sum(
        error <= max(0.05 * size, 2) for error, size in errors_and_sizes
    )
    assert num_within_tolerance >= 0.95 * len(errors_and_sizes) > 0


def assert_frequent_item_estimates(actual, counts):
    total = sum(counts.values())
    reported = {article for article, _, _ in actual}
    assert (
        reported
        >= {article for article, n in counts.items() if n >= 0.005 * total}
        != set()
    )
    for article, estimate, total_lines in actual:
        assert counts[article] >= 0.004 * total and total_lines == total
        assert abs(estimate - counts[article]) <= 0.001 * total


def test_distinct_buyers(spark, store_dir):
    expected = exact(
        store_dir,
        """SELECT category_id, period, count(*), count(DISTINCT user_id)
           FROM (SELECT *, unnest([month, month[:4], 'all']) AS period FROM sales)
           JOIN store_users USING (user_id)
           WHERE quantity > 0 AND month IS NOT NULL AND category_id IS NOT NULL
           GROUP BY ALL ORDER BY ALL""",
    )
    actual = sorted(collect_rows(clients.approx_distinct_buyers(spark, store_dir)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert_close(
        [
            (abs(row[3] - ref_row[3]), ref_row[3])
            for row, ref_row in zip(actual, expected)
        ]
    )


def test_buyer_overlap(spark, store_dir):
    buyers = defaultdict(set)
    for category, user in exact(
        store_dir,
        """SELECT DISTINCT category_id, user_id
           FROM sales JOIN store_users USING (user_id) JOIN categories USING (category_id)
           WHERE quantity > 0""",
    ):
        buyers[category].add(user)
    actual = sorted(
        collect_rows(clients.approx_category_buyer_overlap(spark, store_dir))
    )
    assert [row[:2] for row in actual] == list(combinations(sorted(buyers), 2))

    def get_error_and_size(a, b, approx_intersection, approx_union):
        intersection = len(buyers[a] & buyers[b])
        union = len(buyers[a] | buyers[b])
        return (
            max(abs(approx_intersection - intersection), abs(approx_union - union)),
            union,
        )

    assert_close([get_error_and_size(*row) for row in actual])


@pytest.mark.parametrize(
    "estimate",
    [
        lambda store: estimates.approx_distinct_buyers(
            estimates.monthly_buyer_sketches(store)
        ),
        estimates.approx_category_buyer_overlap,
    ],
    ids=["distinct", "overlap"],
)
def test_buyer_estimates_ignore_duplicates_and_row_order(spark, data_dir, estimate):
    store = Store.open(spark, data_dir / "sf0.1")
    lines = store.order_items
    shuffled = store.with_tables(
        order_items=lines.union(lines.filter("quantity > 1")).repartition(5)
    )
    baseline, with_duplicates = (
        collect_rows(estimate(s).drop("line_count")) for s in (store, shuffled)
    )
    assert_same_rows(baseline, with_duplicates)


def test_order_value_quantiles(spark, store_dir):
    values = defaultdict(list)
    for month, value in exact(
        store_dir,
        """SELECT month, sum(revenue) AS value FROM sales WHERE month IS NOT NULL
           GROUP BY month, order_id ORDER BY value""",
    ):
        values[month].append(value)
        values["all"].append(value)
    actual = sorted(collect_rows(sales.approx_order_value_quantiles(spark, store_dir)))
    assert [row[:2] for row in actual] == list(
        product(sorted(values), (25, 50, 75, 90, 99))
    )
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for period, percentile, count, value in actual:
        min_rank = bisect_left(values[period], value) + 1
        max_rank = bisect_right(values[period], value)
        tolerance = count / 200 + 1
        assert count == len(values[period]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_frequent_articles(spark, store_dir):
    query = "SELECT article, count(*) FROM order_items WHERE article IS NOT NULL GROUP BY ALL"
    actual = collect_rows(sales.approx_frequent_articles(spark, store_dir))
    assert_frequent_item_estimates(actual, dict(exact(store_dir, query)))


def test_finds_article_at_frequency_threshold_in_high_cardinality_data(spark):
    row_id = col("id")
    article = when(row_id % 200 == 0, "on").when(row_id % 251 == 1, "under")
    lines = spark.range(400_000, numPartitions=16).select(
        article.otherwise(row_id.cast("string")).alias("article")
    )
    counts = Counter(article for (article,) in collect_rows(lines))
    assert_frequent_item_estimates(
        collect_rows(estimates.approx_frequent_articles(lines)), counts
    )
