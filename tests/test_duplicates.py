"""Test duplicate detection against brute-force reference implementations."""

import random
import string
from collections import defaultdict
from functools import cache
from itertools import combinations
from os.path import commonprefix

import pytest
from pyspark.sql.functions import lit

from tests.stores import NOON, lines, order, product
from tests.support import collect_rows
from tillworks import Store
from tillworks.operators import duplicates
from tillworks.scaling import close_texts


def normalize_name(name):
    return " ".join(name.lower().split())


@cache
def edits(a, b, budget=2):
    """Return the Levenshtein distance if it is at most `budget`, or else a value above `budget`."""
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b or budget == 0:
        return len(a) + len(b)
    return 1 + min(
        edits(*rest, budget - 1) for rest in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def assert_similar_names_are_exact(store):
    blocks = defaultdict(list)
    columns = ["article", "product_name", "manufacturer_id", "category_id"]
    for article, name, *blocking_key in collect_rows(store.products, *columns):
        if None not in (article, *blocking_key) and normalize_name(name):
            blocks[tuple(blocking_key)].append((article, normalize_name(name)))
    expected = [
        (a, b, edits(name_a, name_b))
        for block in blocks.values()
        for (a, name_a), (b, name_b) in combinations(sorted(block), 2)
        if edits(name_a, name_b) <= 2
    ]
    assert expected and sorted(
        collect_rows(duplicates.similar_product_names(store))
    ) == sorted(expected)


def assert_groups_are_exact(store):
    files = {photo for (photo,) in collect_rows(store.photo_files, "photo")}
    stocks, articles_by_key = {}, defaultdict(set)
    columns = ["article", "product_name", "manufacturer_id", "photo", "stock"]
    for article, name, manufacturer, photo, stock in collect_rows(
        store.products, *columns
    ):
        if article is not None:
            stocks[article] = stock
            if manufacturer is not None and normalize_name(name):
                articles_by_key[manufacturer, normalize_name(name)].add(article)
            if photo is not None and photo.strip() in files:
                articles_by_key[photo.strip()].add(article)

    groups = []
    for linked in (
        articles for articles in articles_by_key.values() if len(articles) > 1
    ):
        overlapping = [group for group in groups if group & linked]
        groups = [group for group in groups if not group & linked] + [
            linked.union(*overlapping)
        ]
    expected = [(a, min(g), len(g), sum(map(stocks.get, g))) for g in groups for a in g]
    actual = collect_rows(duplicates.duplicate_product_groups(store))
    assert expected and sorted(actual) == sorted(expected)


def make_single_category_store(store_of, names):
    blocking_key = {"manufacturer_id": 1, "category_id": 1}
    return store_of(
        products=[
            product(f"A{n}", name, **blocking_key) for n, name in enumerate(names)
        ]
    )


def add_typos(rng, name):
    """Return the name with up to three random single-character edits."""
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(name) + 1)
        replacement = rng.choice(["", "7", "z", "ё", "🔥", " "])
        name = name[:pos] + replacement + name[pos + rng.randrange(2) :]
    return name


@pytest.mark.parametrize("store", ["messy_dir", "sample_dir"])
def test_similar_names_match_brute_force(spark, request, store):
    assert_similar_names_are_exact(Store.open(spark, request.getfixturevalue(store)))


@pytest.mark.parametrize("pairs_per_member", [close_texts.PAIRS_PER_MEMBER, 2])
def test_finds_typos_anywhere_in_names_of_any_length(
    store_of, monkeypatch, pairs_per_member
):
    monkeypatch.setattr(close_texts, "PAIRS_PER_MEMBER", pairs_per_member)
    rng = random.Random(11)
    originals = [
        "я",
        "ab",
        "a1б",
        "Мышь Kivo DN-7282, синий",
        "1234567890123",
        "кабель 5 м, " * 60,
    ]
    names = [add_typos(rng, name) for name in originals for _ in range(25)]
    assert_similar_names_are_exact(make_single_category_store(store_of, names))


def test_similar_names_are_exact_when_many_share_a_segment(store_of):
    rng = random.Random(12)
    names = [
        "20240001 " + "".join(rng.choices("абвг", k=rng.randrange(9)))
        for _ in range(500)
    ]
    assert_similar_names_are_exact(
        make_single_category_store(store_of, [*names, "2024001", "202401"])
    )


@pytest.mark.parametrize(
    "pattern", ["{common} {own}", "{own} {common}", "{own[0]}{common}{own}!"]
)
def test_names_with_common_substring_produce_few_candidate_pairs(store_of, pattern):
    rng = random.Random(13)
    common = "кабель usb type-c 3.1 gen2 100w 2024 год"
    codes = sorted(
        {"".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(20_000)}
    )
    names = [pattern.format(common=common, own=code) for code in codes]
    store = make_single_category_store(
        store_of, [names[0].replace("usb", "ub"), *names]
    )
    texts = store.products.select("article", lit(1), "product_name").toDF(
        "id", "scope", "text"
    )
    assert close_texts.candidate_pairs(texts).count() < 50 * len(names)
    assert collect_rows(duplicates.similar_product_names(store)) == [("A0", "A1", 1)]


def test_names_sharing_only_a_prefix_produce_few_candidate_pairs(spark):
    rng = random.Random(14)
    suffixes = ("".join(rng.choices(string.ascii_lowercase, k=16)) for _ in range(600))
    rows = [(n, n % 30, f"кабель usb {suffix}") for n, suffix in enumerate(suffixes)]
    texts = spark.createDataFrame(rows, "id long, scope long, text string")
    assert close_texts.candidate_pairs(texts).count() < len(rows) / 10


def test_many_duplicates_of_two_similar_names_produce_all_pairs(store_of):
    assert_similar_names_are_exact(
        make_single_category_store(store_of, ["Пакет", "ПАКЕТЫ "] * 200)
    )


@pytest.mark.parametrize("store", ["messy_dir", "sample_dir"])
def test_duplicate_groups_are_connected_components(spark, request, store):
    assert_groups_are_exact(Store.open(spark, request.getfixturevalue(store)))


def test_name_and_photo_matches_are_grouped_transitively(store_of):
    chain = [
        product(
            f"A{n}", f"Имя {n // 2}", manufacturer_id=1, photo=f"{(n + 1) // 2}.png"
        )
        for n in range(120)
    ]
    files = [(f"{n}.png", 1, NOON) for n in range(61) if n != 45]
    assert_groups_are_exact(store_of(products=chain, photo_files=files))


def test_duplicate_orders_ignore_line_splits_but_distinguish_null_from_empty(store_of):
    store = store_of(
        store_orders=[order(f"O{n}", "когда-то", user_id=1) for n in range(1, 6)],
        order_items=lines(
            ("O1", "A", 3),
            ("O1", None, 1),
            ("O2", None, 1),
            ("O2", "A", 1),
            ("O2", "A", 2),
            ("O3", "A", 3),
            ("O3", "", 1),
        ),
    )
    assert collect_rows(duplicates.duplicate_orders(store)) == [("O2", "O1", 1, 2)]
