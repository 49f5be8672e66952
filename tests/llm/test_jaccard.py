import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tillworks.llm import corpus, jaccard, queries
from tillworks.llm.count_tree import CountTree
from tillworks.llm.shingles import shingle_sets


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force_pairs(texts, width=5, threshold=Fraction(3, 4)):
    shingles_by_id = {
        doc_id: shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles_by_id.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    unions = (
        (a, b, n, len(shingles_by_id[a]) + len(shingles_by_id[b]) - n)
        for (a, b), n in overlaps.items()
    )
    return [
        (a, b, n, n / union)
        for a, b, n, union in unions
        if Fraction(n, union) >= threshold
    ]


def brute_force_components(texts):
    edges = brute_force_pairs(texts)
    component_ids = {doc_id: doc_id for doc_id in texts}
    while any(component_ids[a] != component_ids[b] for a, b, *_ in edges):
        for a, b, *_ in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    degrees = Counter(node for edge in edges for node in edge[:2])
    return [
        (doc_id, len(shingles(texts[doc_id])), component_ids[doc_id], degrees[doc_id])
        for doc_id in texts
    ]


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "x", "y", f"new{seed}"])
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build clustered and chained near duplicates, exact duplicates and boilerplate-heavy texts."""
    base_text = make_text(1, 90)
    chain_words = make_text(2, 400).split()
    boilerplate = make_text(3, 60)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "É", "é"]
    texts += [make_text(4, 30_000), mutate_text(make_text(4, 30_000), 1, 500)]
    texts += [mutate_text(base_text, n, n % 5) for n in range(200)]
    texts += [" ".join(chain_words[n : n + 100]) for n in range(0, 300, 12)]
    texts += [f"{boilerplate} {make_text(n, n % 25)}" for n in range(100, 180)]
    texts += [make_text(5, 40)] * 100 + [
        "a b c d e f g",
        "a b c d e f g h",
        "q a b c d e f r",
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, -20))


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé \n\x0b\x1f\xa0", max_size=40), max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, width):
    hashes, offsets = shingle_sets(pa.array(["skipped", *texts])[1:], width)
    hashed_sets = [hashes[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
    exact_sets = [shingles(text, width) for text in texts]
    assert list(map(len, hashed_sets)) == list(map(len, exact_sets))
    overlaps = [len({*a} & {*b}) for a in hashed_sets for b in hashed_sets]
    assert overlaps == [len(a & b) for a in exact_sets for b in exact_sets]


def test_count_tree_candidates_are_pairs_whose_upper_bound_meets_threshold():
    rng = np.random.default_rng(1)
    centroids = rng.integers(0, 40, (12, 6))
    counts = centroids[rng.integers(0, 12, 700)] + rng.integers(0, 5, (700, 6))
    left, right = counts[:600], counts[600:]
    trees = [CountTree.build(points, points.sum(axis=1)) for points in (left, right)]
    max_overlap = np.minimum(left[:, None], right).sum(axis=2)
    is_candidate = 4 * max_overlap >= 3 * (
        left.sum(axis=1)[:, None] + right.sum(axis=1) - max_overlap
    )
    assert 0 < is_candidate.mean() < 0.2
    candidates = trees[0].candidates(trees[1], Fraction(3, 4))
    assert sorted(zip(*candidates)) == list(zip(*is_candidate.nonzero()))


def test_components_match_brute_force_with_many_tiles_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "POINTS_PER_TILE", 16)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", 0)
    texts = make_near_duplicate_corpus()
    rows = [*texts.items(), (None, make_text(5, 40)), (3, texts[3]), (4, texts[4])]
    components = jaccard.jaccard_components(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_same_rows(
        collect_rows(components.drop("representative_id")),
        brute_force_components(texts),
    )


def test_dense_cluster_skips_most_tile_comparisons(spark, monkeypatch):
    pair_counts = []
    spanning_forests = jaccard.spanning_forests

    def spanning_forests_spy(tile_pairs, threshold):
        pair_counts.append(tile_pairs.count())
        return spanning_forests(tile_pairs, threshold)

    monkeypatch.setattr(jaccard, "spanning_forests", spanning_forests_spy)
    monkeypatch.setattr(jaccard, "POINTS_PER_TILE", 128)
    words = make_text(1, 120).split()
    texts = [
        " ".join([*words[: n % 120], f"new{n}", *words[n % 120 + 1 :]])
        for n in range(6400)
    ]
    components = jaccard.jaccard_components(documents(spark, texts))
    assert set(collect_rows(components, "component_id", "n_links")) == {(0, 6399)}
    # Without pruning, the 50 tiles would produce 1,275 pairs.
    assert pair_counts[0] < 300


def test_pairs_match_brute_force_with_custom_width_and_threshold(spark):
    text_by_shingles = {
        frozenset(shingles(text, 3)): text
        for text in make_near_duplicate_corpus().values()
    }
    texts = dict(enumerate(text_by_shingles.values()))
    pairs = jaccard.jaccard_pairs(
        documents(spark, list(texts.items())), width=3, threshold=0.6
    )
    assert_same_rows(collect_rows(pairs), brute_force_pairs(texts, 3, Fraction(3, 5)))


def test_sample_corpus_components_match_brute_force(spark, sample_dir, sample_texts):
    components = queries.near_duplicate_classes(spark, sample_dir).drop(
        "representative_id"
    )
    assert_same_rows(collect_rows(components), brute_force_components(sample_texts))


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.jaccard_components(documents(spark, []), threshold=0)
