import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import documents, with_conflicting_columns, word
from tests.support import assert_same_rows, collect_rows
from tillworks.llm import kneser_ney, ngram_shards, queries
from tillworks.llm.corpus import read_table
from tillworks.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    LanguageModel,
    estimate_discounts,
    train_language_model,
)
from tillworks.llm.quality import classify_quality, compute_perplexities


def make_markov_text(seed, num_words):
    """Generate synthetic text in which each word depends on the previous one."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(num_words):
        word_id = (word_id * 7 * rng.randrange(2) + int(rng.paretovariate(0.6))) % 900
        words.append(word(word_id, "abcdefg") + rng.choice(["", "", "", "", ",", "?!"]))
    return " ".join(words).capitalize()


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order, left_out=()):
        self.order, self.known = order, {
            token for text in texts for token in self.split(text)
        }
        self.after, self.discounts = defaultdict(dict), {}
        counts = Counter(
            ngram for text in texts for ngram in self.grams(text)
        ) - Counter(left_out)
        for length in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[length] = (
                0,
                *estimate_discounts(*(counts_of_counts[n] for n in (1, 2, 3, 4))),
            )
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def split(self, text):
        return re.findall(r"\w+|[^\w\s]+", (text or "").lower())

    def grams(self, text):
        tokens = [
            token if token in self.known else "<unk>" for token in self.split(text)
        ]
        padded = ["<s>"] * (self.order - 1) + tokens + ["</s>"]
        return list(zip(*(padded[n:] for n in range(self.order))))

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.known) + 2)
        backoff_prob = self.chance(ngram[1:])
        successor_counts = self.after[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not successor_counts:
            return backoff_prob
        ngram_count = successor_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discounts[min(count, 3)] for count in successor_counts.values()
        )
        return (
            ngram_count - discounts[min(ngram_count, 3)] + backoff_mass * backoff_prob
        ) / sum(successor_counts.values())

    def perplexity(self, text):
        ngram_counts = Counter(self.grams(text))
        probs = {ngram: self.chance(ngram) for ngram in ngram_counts}
        mean_log_prob = (
            sum(math.log(probs[ngram]) * count for ngram, count in ngram_counts.items())
            / ngram_counts.total()
        )
        return math.exp(-mean_log_prob) if self.split(text) else None


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2**63 - 1), st.integers(0, 2**40)), max_size=30)
)
def test_blocks_round_trip_and_counts_are_summed_by_key(entries):
    table = np.array(sorted(entries), np.int64).reshape(-1, 2).T
    unpacked = ngram_shards.unpack_sorted(ngram_shards.pack_sorted(table))
    assert unpacked.tolist() == table.tolist()
    expected = {
        key: 2 * sum(n for other_key, n in entries if other_key == key)
        for key, _ in entries
    }
    assert dict(ngram_shards.summed([table, unpacked]).T.tolist()) == expected


def test_fast_argsort_orders_keys_differing_only_in_low_bits():
    keys = np.array([2**62 + 3, 5, 2**62 + 1, 4, 2**62 + 3, 2**62])
    assert keys[ngram_shards.fast_argsort(keys)].tolist() == sorted(keys)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(9, 0, 0, 0)
        == estimate_discounts(9, 1, 50, 1)
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order, passes", [(1, 1), (3, 2), (4, 1)])
def test_perplexities_match_reference_model(spark, tmp_path, order, passes):
    train_texts = [None, "", *(make_markov_text(n % 70, 150) for n in range(80))]
    model = train_language_model(documents(spark, train_texts), tmp_path, order)
    reference = ReferenceKneserNey(train_texts, order)
    assert 100 < len(reference.known) == model.vocabulary_size
    context = reference.grams(train_texts[5])[9][:-1]
    probs = [
        reference.chance((*context, token))
        for token in [*reference.known, "<unk>", "</s>"]
    ]
    assert sum(probs) == pytest.approx(1)

    texts = [None, " ", "Ünseen 漢字 words", train_texts[9]]
    texts += [f"{make_markov_text(99, 50)} " * 1000, make_markov_text(98, 300)]
    rows = [(n, text, "en") for n, text in enumerate(texts)] + [
        (None, make_markov_text(97, 9), None)
    ] * 6
    docs = with_conflicting_columns(documents(spark, rows, ["lang"])).repartition(12)
    assert_same_rows(
        collect_rows(compute_perplexities(docs, model, passes=passes)),
        [
            (doc_id, lang, len(reference.split(text)), reference.perplexity(text))
            for doc_id, text, lang in rows
        ],
    )


@pytest.mark.parametrize("order", [1, 4])
def test_multi_pass_counting_matches_reference_model(
    spark, tmp_path, monkeypatch, order
):
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_TURN", 1)
    monkeypatch.setattr(kneser_ney, "MAX_TURNS", 3)
    train_texts = [None, "a", *(make_markov_text(n % 30, 150) for n in range(40))]
    text = make_markov_text(99, 300)
    model = train_language_model(
        documents(spark, train_texts).repartition(20), tmp_path, order
    )
    reference = ReferenceKneserNey(train_texts, order)
    assert model.vocabulary_size == len(reference.known)
    scored_docs = compute_perplexities(
        documents(spark, [(0, text, "en")], ["lang"]), model
    )
    assert_same_rows(
        collect_rows(scored_docs, "perplexity"), [(reference.perplexity(text),)]
    )


def test_distinguishes_rare_from_unseen_words_in_large_vocabulary(spark, tmp_path):
    words = [word(n, "abcdefghij") for n in range(120_050)]
    *train_texts, unseen_text = (
        " ".join(words[n : n + 50]) for n in range(0, len(words), 50)
    )
    model = train_language_model(documents(spark, train_texts), tmp_path)
    docs = documents(
        spark, [(0, train_texts[-1], "en"), (1, unseen_text, "en")], ["lang"]
    )
    actual = dict(
        collect_rows(compute_perplexities(docs, model), "doc_id", "perplexity")
    )
    assert actual[0] < actual[1] / 100
    reference = ReferenceKneserNey(train_texts, 3)
    assert actual == pytest.approx(
        {0: reference.perplexity(train_texts[-1]), 1: reference.perplexity(unseen_text)}
    )


def test_training_text_uses_leave_one_out_scoring(spark, tmp_path):
    train_texts = [make_markov_text(n, 40) for n in range(50)]
    train_language_model(documents(spark, train_texts), tmp_path)
    model = LanguageModel.open(tmp_path)
    reference = ReferenceKneserNey(train_texts, 3)
    log_probs = []
    for ngram in reference.grams(train_texts[0]):
        leave_one_out_model = ReferenceKneserNey(train_texts, 3, left_out=[ngram])
        leave_one_out_model.discounts = reference.discounts
        log_probs.append(math.log(leave_one_out_model.chance(ngram)))
    docs = documents(spark, [(0, train_texts[0], "en")], ["lang"])
    actual = collect_rows(
        compute_perplexities(docs, model, trained_on=True), "perplexity"
    )
    assert_same_rows(actual, [(math.exp(-sum(log_probs) / len(log_probs)),)])


def test_applies_per_language_threshold_and_keeps_ties(spark, tmp_path):
    model = train_language_model(
        documents(spark, [make_markov_text(n, 200) for n in range(30)]), tmp_path
    )
    rows = [(n, make_markov_text(100 + n, 60), "en") for n in range(8)] + [
        (8, "### junk $$$", "en")
    ]
    rows += [(9, "zz | yy | xx", "en"), (10, None, "en")]
    rows += [(n, "zz yy", None) for n in range(11, 21)]
    predictions = classify_quality(
        documents(spark, rows, ["lang"]), model, keep_quantile=0.8
    )
    assert {
        doc_id
        for doc_id, keep in collect_rows(predictions, "doc_id", "keep")
        if not keep
    } == {8, 9, 10}


def test_handles_empty_shards(spark, tmp_path):
    model = train_language_model(documents(spark, ["a b"]), tmp_path)
    text = make_markov_text(1, 50)
    docs = documents(spark, [(0, text, "en")], ["lang"])
    actual = collect_rows(compute_perplexities(docs, model), "perplexity")
    assert_same_rows(actual, [(ReferenceKneserNey(["a b"], 3).perplexity(text),)])


def test_handles_empty_tables(spark, tmp_path):
    empty_docs = documents(spark, [], ["lang"])
    model = train_language_model(empty_docs, tmp_path)
    assert collect_rows(classify_quality(empty_docs, model)) == []
    scored_docs = compute_perplexities(
        documents(spark, [(1, "any text", "en")], ["lang"]), model
    )
    assert_same_rows(collect_rows(scored_docs), [(1, "en", 2, 2.0)])


def test_low_quality_sample_docs_have_higher_perplexity_than_unlabelled_docs(
    spark, sample_dir
):
    labels = read_table(spark, sample_dir, "labels")
    scored_rows = (
        queries.perplexity_quality(spark, sample_dir)
        .join(labels, "doc_id", "left")
        .collect()
    )
    low_quality, high_quality, unlabelled = (
        [r.perplexity for r in scored_rows if r.quality == q] for q in (0, 1, None)
    )
    assert np.greater.outer(low_quality, unlabelled).mean() > 0.8
    assert np.median(high_quality) == pytest.approx(np.median(unlabelled), rel=0.2)
    assert np.mean([row.keep for row in scored_rows if row.quality == 1]) > 0.97
    assert np.mean([row.keep for row in scored_rows if row.quality == 0]) < 0.4
