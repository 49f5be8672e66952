from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import documents, make_text, with_conflicting_columns
from tests.support import collect_rows
from tillworks.llm import queries
from tillworks.llm.corpus import read_table
from tillworks.llm.crf import Features, forward_backward
from tillworks.llm.language import fit_language_tagger, identify_language

# Synthetic languages with overlapping alphabets. All of them share the word "ok".
ALPHABETS = {"aa": "abcdefghij", "bb": "ghijklmnop", "cc": "абвгдежзик"}


def make_language_text(lang, seed, num_words):
    return make_text(seed, num_words, ALPHABETS[lang])


@pytest.fixture(scope="module")
def tagger(spark):
    langs = [*ALPHABETS] * 40
    rows = [
        (n, f"{make_language_text(lang, n, 150)} ok OK", lang)
        for n, lang in enumerate(langs)
    ]
    rows += [
        rows[0],
        (200, None, "aa"),
        (201, "123", "dd"),
        (202, "text", None),
        (None, "x", "ee"),
    ]
    return fit_language_tagger(
        with_conflicting_columns(documents(spark, rows, ["lang"]))
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 0, 4, 5, 5, 11, 13, 13])
    emissions = rng.normal(size=(13, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((13, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in zip(offsets, offsets[1:]):
        positions = np.arange(start, end)
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        scores = [
            emissions[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
            for p in paths
        ]
        weights = np.exp(scores)
        for path, prob in zip(paths, weights / weights.sum()):
            marginals[positions, path] += prob
            np.add.at(transition_counts, (path[:-1], path[1:]), prob)
    actual = forward_backward(emissions, offsets, transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_word_features_are_independent_of_other_words():
    single = Features.of(pa.array(["naïve"]), np.array([7]))
    batch = Features.of(pa.array(["a", "naïve", "漢字"]), np.array([0, 7, 0]))
    assert (
        batch.ids[:, batch.offsets[1] : batch.offsets[2]].tolist()
        == single.ids.tolist()
    )


def test_detects_code_switching_and_tags_shared_words_by_context(spark, tagger):
    text = f"{make_language_text('aa', 901, 6)} ok {make_language_text('aa', 902, 5)}, {make_language_text('cc', 903, 2)} ok "
    text += f"{make_language_text('cc', 904, 2)}.\n{make_language_text('bb', 905, 23).upper()}"
    (prediction,) = (
        identify_language(documents(spark, [text]), tagger)
        .select("language.*")
        .collect()
    )
    assert list(map(tuple, prediction.segments)) == [
        ("aa", 0, 12),
        ("cc", 12, 5),
        ("bb", 17, 23),
    ]
    assert (prediction.lang, prediction.score) == (
        "bb",
        pytest.approx(23 / 40, abs=0.03),
    )
    assert (tagger.chain.transitions.argmax(axis=1) == np.arange(3)).all()


def test_handles_edge_case_rows(spark, tagger):
    non_alphabetic_texts = [None, "", " \n", "12 + 3 😀 ́ 1́"]
    long_mixed_text = (
        f"{make_language_text('aa', 1, 20_000)} {make_language_text('cc', 2, 30_000)}"
    )
    rows = [
        *enumerate(non_alphabetic_texts),
        (9, long_mixed_text),
        *[(None, make_language_text("bb", 3, 9))] * 2,
    ]
    predictions = identify_language(
        with_conflicting_columns(documents(spark, rows)), tagger
    )
    langs, scores = zip(*collect_rows(predictions, "language.lang", "language.score"))
    assert tagger.languages == [*ALPHABETS] and langs == ("und",) * 4 + (
        "cc",
        "bb",
        "bb",
    )
    assert scores == pytest.approx([0, 0, 0, 0, 0.6, 1, 1], abs=0.03)


def test_language_is_undetermined_without_training_data(spark):
    empty_tagger = fit_language_tagger(documents(spark, [], ["lang"]))
    predictions = identify_language(documents(spark, ["text"]), empty_tagger)
    assert collect_rows(predictions, "language.lang") == [("und",)]
    assert collect_rows(identify_language(documents(spark, []), empty_tagger)) == []


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    predictions = queries.language_predictions(spark, sample_dir)
    held_out = predictions.filter("held_out").join(docs, "doc_id")
    assert (
        np.mean(
            [
                predicted == label
                for predicted, label in collect_rows(held_out, "lang_pred", "lang")
            ]
        )
        > 0.98
    )
