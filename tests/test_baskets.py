"""Test the market basket analyses against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from tests.stores import lines, product
from tests.support import assert_matches_sql, get_final_plan, collect_rows
from tillworks import Store
from tillworks.definitions import get_sql_definition
from tillworks.operators import basket_links, basket_rank, basket_sums, baskets
from tillworks.scaling import joins


def collect_baskets(store):
    known_articles = {
        article for (article,) in collect_rows(store.products, "article")
    } - {None}
    articles_by_order = defaultdict(set)
    for _, order_id, article, quantity in collect_rows(store.order_items):
        if order_id is not None and article in known_articles and quantity > 0:
            articles_by_order[order_id].add(article)
    return list(articles_by_order.values())


def make_store_with_baskets(store_of, transactions):
    items = [
        (f"O{n}", article, 1)
        for n, basket in enumerate(transactions)
        for article in basket
    ]
    articles = {article for _, article, _ in items}
    return store_of(products=[product(a) for a in articles], order_items=lines(*items))


def assert_rank_is_exact(store):
    weights = Counter(
        pair for basket in collect_baskets(store) for pair in permutations(basket, 2)
    )
    index = {article: n for n, article in enumerate(sorted({a for a, _ in weights}))}
    matrix = np.zeros((len(index), len(index)))
    for (a, b), weight in weights.items():
        matrix[index[a], index[b]] = weight
    coefficients = np.eye(len(index)) - 0.85 * matrix / matrix.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(index), 0.15))

    assert sorted(collect_rows(basket_rank.copurchase_rank(store))) == [
        (
            article,
            np.count_nonzero(matrix[n]),
            matrix[n].sum(),
            pytest.approx(scores[n], rel=1e-3),
        )
        for article, n in index.items()
    ]


def assert_bundles_are_exact(store):
    transactions = collect_baskets(store)
    min_support = max(5, -(-len(transactions) // 1000))
    basket_ids = defaultdict(set)
    for n, basket in enumerate(transactions):
        for article in basket:
            basket_ids[article].add(n)
    frequent_items = {
        article: ids for article, ids in basket_ids.items() if len(ids) >= min_support
    }

    expected, itemsets = [], {
        (article,): ids for article, ids in frequent_items.items()
    }
    while itemsets:
        itemsets = {
            (*bundle, article): shared
            for bundle, ids in itemsets.items()
            for article in frequent_items
            if article > bundle[-1]
            and len(shared := ids & frequent_items[article]) >= min_support
        }
        expected += [
            (list(bundle), len(bundle), len(ids)) for bundle, ids in itemsets.items()
        ]
    assert expected and sorted(collect_rows(baskets.frequent_bundles(store))) == sorted(
        expected
    )


@pytest.mark.parametrize("store", ["messy_dir", "sample_dir"])
def test_rank_solves_the_linear_system(spark, request, store):
    assert_rank_is_exact(Store.open(spark, request.getfixturevalue(store)))


def test_rank_converges_on_stars_chains_and_isolated_pairs(store_of):
    star = [("hub", f"leaf{n}") for n in range(30)]
    chain = [(f"link{n}", f"link{n + 1}") for n in range(6)]
    assert_rank_is_exact(
        make_store_with_baskets(store_of, [*star, *chain, ("x", "y"), ("alone",)])
    )


def test_rank_is_exact_with_hot_keys_large_orders_and_duplicate_baskets(
    store_of, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(basket_sums, "MAX_PACKED_BASKET", 30)
    rng = random.Random(4)
    articles = [f"A{n}" for n in range(60)]
    small_baskets = [("hub", *rng.sample(articles, 2)) for _ in range(80)]
    transactions = [*small_baskets, *[articles[:40]] * 2, *[articles[35:55]] * 3]
    assert_rank_is_exact(make_store_with_baskets(store_of, transactions))


def test_basket_sums_does_not_reshuffle_items(spark, capsys):
    rows = [(1, 0, 2, 1), (1, 1, 2, 1), (2, 1, 2, 3), (2, 2, 2, 3)]
    items = spark.createDataFrame(
        rows, "basket long, article long, size long, copies long"
    )
    shares = spark.createDataFrame(
        [(0, 1.0), (1, 10.0), (2, 100.0)], "article long, share double"
    )
    with basket_sums.basket_sums(items, bands=2) as sum_shares:
        assert sorted(collect_rows(sum_shares(shares))) == [
            (0, 11.0),
            (1, 341.0),
            (2, 330.0),
        ]
        assert "basket#" not in get_final_plan(sum_shares(shares), capsys)


def test_results_are_exact_with_oversized_baskets(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(basket_links, "OUTSIZED_ABOVE", 2)
    store = Store.open(spark, messy_dir)
    pairs_df = baskets.products_bought_together(store)
    assert_matches_sql(
        pairs_df, messy_dir, get_sql_definition("products_bought_together")
    )
    assert_rank_is_exact(store)


def test_finds_pairs_that_cooccur_only_in_oversized_baskets(store_of, monkeypatch):
    monkeypatch.setattr(basket_links, "OUTSIZED_ABOVE", 10)
    rng = random.Random(5)
    articles = [f"A{n:02d}" for n in range(40)]
    transactions = [rng.sample(articles, size) for size in [25] * 5 + [3] * 40]
    pair_counts = Counter(
        pair for basket in transactions for pair in combinations(sorted(basket), 2)
    )
    pairs_df = baskets.products_bought_together(
        make_store_with_baskets(store_of, transactions)
    )
    assert sorted(
        collect_rows(pairs_df, "article_a", "article_b", "pair_baskets")
    ) == sorted((*pair, count) for pair, count in pair_counts.items() if count >= 3)


def test_full_catalog_baskets_are_not_expanded_into_pairs(store_of):
    # Expanding these baskets would produce 2.5 billion pairs.
    all_articles = [f"A{n}" for n in range(50_000)]
    store = make_store_with_baskets(
        store_of, [all_articles, all_articles, *[("A1", "A2")] * 3]
    )
    pairs_df = baskets.products_bought_together(store)
    assert collect_rows(pairs_df, "article_a", "article_b", "pair_baskets") == [
        ("A1", "A2", 5)
    ]
    assert set(collect_rows(basket_rank.copurchase_rank(store), "neighbours")) == {
        (49_999,)
    }
    assert collect_rows(baskets.frequent_bundles(store)) == [(["A1", "A2"], 2, 5)]


def test_many_large_baskets_are_not_expanded_into_pairs(store_of):
    # A ring of 25 baskets, each sharing half its 4,000 articles with the next: 200 million pairs.
    ring = [[f"A{(2000 * n + k) % 50_000}" for k in range(4000)] for n in range(25)]
    store = make_store_with_baskets(
        store_of, [*ring, ("A1", "A2"), *[("A1", "A2000", "A9000")] * 2]
    )
    pair_counts = collect_rows(
        baskets.products_bought_together(store), "article_b", "pair_baskets"
    )
    assert sorted(pair_counts) == [("A2", 3), ("A2000", 3)]
    degrees = collect_rows(basket_links.neighbour_counts(baskets.basket_items(store)))
    outliers = {article: count for article, count in degrees if count != 5999}
    assert len(degrees) == 50_000 and outliers == {
        "A1": 6000,
        "A2000": 6000,
        "A9000": 6001,
    }


def test_overlapping_large_baskets_produce_unique_class_pairs(store_of):
    rng = random.Random(6)
    articles = [f"A{n}" for n in range(2000)]
    store = make_store_with_baskets(
        store_of, [rng.sample(articles, 1000) for _ in range(25)]
    )
    classes = basket_links.group_by_oversized_baskets(
        baskets.basket_items(store)
    ).baskets
    overlaps = basket_links.class_overlaps(classes).toPandas()
    assert not overlaps.duplicated(["group", "other"]).any()
    assert overlaps.shared.sum() == 25 * 1000 * 1001 // 2
    assert basket_links.join_classes_to_masks(classes).count() < len(overlaps) / 2


@pytest.mark.parametrize("store", ["messy_dir", "sample_dir"])
def test_bundles_match_brute_force_frequent_itemsets(spark, request, store):
    assert_bundles_are_exact(Store.open(spark, request.getfixturevalue(store)))


def test_bundles_have_no_size_limit(store_of):
    assert_bundles_are_exact(
        make_store_with_baskets(store_of, [*["abcdefg"] * 5, *["abz"] * 4])
    )
