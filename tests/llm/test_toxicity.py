"""The insults in this module are synthetic nonsense words."""

import pickle
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tillworks.llm import queries
from tillworks.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from tillworks.llm.block_max import BlockMaxIndex
from tillworks.llm.corpus import read_table
from tillworks.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tillworks.sources.scratch import scratch_scope, get_shared_folder

INSULTS = ["zorgling", "zorglish", "Quux!", "VRUTZ", "wyzzer"]


def example(seed, toxic):
    insults = random.Random(seed).choices(INSULTS, k=3 * toxic)
    return " ".join([make_text(seed, 60), *insults, make_text(-seed, 20 + seed % 50)])


def make_labels_df(spark, rows):
    schema = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32())])
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def get_informative_terms(model):
    return model.weights.terms.filter(model.weights.telling).to_pylist()


@pytest.fixture(scope="module")
def examples():
    return {n: example(n, n % 5 == 0) for n in range(1, 400)}


@pytest.fixture(scope="module")
def model(spark, examples):
    duplicates = [(n, examples[5]) for n in range(1000, 1200)]
    rows = [*examples.items(), *duplicates, (None, "no id"), (500, None)]
    labels = [(n, int(n % 5 == 0)) for n in examples] + [(n, 1) for n, _ in duplicates]
    labels += [(None, 1), (1, None), (1, 0), (2, 7), (500, 0), (9999, 1)]
    return fit_toxicity(
        with_conflicting_columns(documents(spark, rows)), make_labels_df(spark, labels)
    )


def test_search_is_exact_with_ties_and_prunes_most_blocks(monkeypatch):
    rng = np.random.default_rng(1)
    matrix = rng.integers(1, 4, (6000, 40)) / 16 * (rng.random((6000, 40)) < 0.08)
    matrix[np.arange(6000), np.arange(6000) // 150] = 1
    rows, terms = matrix.nonzero()
    index = BlockMaxIndex.build(
        terms, matrix[rows, terms], lengths_to_offsets(np.bincount(rows)), 40
    )
    scored_blocks = []
    score_blocks = BlockMaxIndex.score_blocks

    def spy_score_blocks(index, terms, weights, blocks):
        scored_blocks.extend(blocks)
        return score_blocks(index, terms, weights, blocks)

    monkeypatch.setattr(BlockMaxIndex, "score_blocks", spy_score_blocks)
    for query in matrix[::60]:
        top_ids, scores = index.search(query.nonzero()[0], query[query > 0], 9)
        expected = np.argsort(-(matrix @ query), kind="stable")[:9]
        assert top_ids.tolist() == expected.tolist() and scores == pytest.approx(
            matrix[top_ids] @ query
        )
    assert len(scored_blocks) < 0.25 * 100 * index.block_count


def test_scores_unseen_texts_with_exact_nearest_neighbours(spark, model, examples):
    def to_dense_vectors(texts):
        terms, weights, offsets = model.weights.vectors(pa.array(texts))
        vectors = np.zeros((len(texts), len(model.weights.terms)))
        vectors[offsets_to_row_indices(offsets), terms] = weights
        return vectors

    texts = [example(n, n % 2) for n in range(2000, 2060)]
    cosines = to_dense_vectors(texts) @ to_dense_vectors(list(examples.values())).T
    for row in score_toxicity(documents(spark, texts), model).collect():
        result, doc_cosines = row.toxicity, cosines[row.doc_id]
        assert result.score > 0.8 if row.doc_id % 2 else result.score < 0.1
        actual = [neighbour.cosine for neighbour in result.neighbours]
        assert actual == pytest.approx(
            sorted(doc_cosines[doc_cosines > 0], reverse=True)[:9]
        )
        assert actual == pytest.approx(
            [doc_cosines[neighbour.doc_id - 1] for neighbour in result.neighbours]
        )


def test_duplicate_toxic_examples_do_not_make_neutral_terms_informative(model):
    assert {term[0] for term in get_informative_terms(model)} == set("zqvw")


def test_learns_insult_prefix_from_three_examples_but_not_one(spark):
    insults = [
        "blarghy blargher",
        "blarghs blarghed",
        "blarghen blarghish snorkle snorky snorks",
    ]
    texts = [f"{make_text(n, 40)} {words}" for n, words in enumerate(insults)]
    texts += [make_text(n, 40) for n in range(3, 24)]
    labels = make_labels_df(
        spark, [(n, int(n < len(insults))) for n in range(len(texts))]
    )
    assert get_informative_terms(fit_toxicity(documents(spark, texts), labels)) == [
        "blarg*"
    ]


def test_drops_toxic_rows_and_keeps_edge_cases(spark, model):
    clean = [
        *enumerate([*EDGE_CASE_TEXTS, make_text(1, 50_000) + " quux"]),
        (None, "fine"),
        (None, "fine"),
    ]
    toxic = [
        (50, "zorgliest wyzzer"),
        (51, " ".join(example(n, True) for n in range(400))),
    ]
    docs = with_conflicting_columns(documents(spark, clean + toxic))
    filtered_df = drop_toxic(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and collect_rows(filtered_df, "doc_id", "text") == clean
    )


def test_detects_toxicity_in_long_documents(spark, model):
    abuse = " ".join(example(n, True) for n in range(3000, 3003))
    filler = make_text(2, 100_000)
    long_toxic_text = " ".join(example(n, True) for n in range(2000))
    assert len(long_toxic_text.split()) > 200_000
    toxic = [
        long_toxic_text,
        f"{abuse} {filler}",
        f"{filler} {abuse} {filler}",
        f"{filler} {abuse}",
    ]
    assert collect_rows(
        drop_toxic(documents(spark, [filler, *toxic]), model), "doc_id"
    ) == [(0,)]


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_model_without_toxic_examples_flags_nothing(spark, labels):
    docs = documents(spark, ["zorgling", None])
    trivial_model = fit_toxicity(docs, make_labels_df(spark, labels))
    assert drop_toxic(docs, trivial_model).count() == 2
    assert collect_rows(score_toxicity(documents(spark, []), trivial_model)) == []


def test_detects_toxicity_in_languages_with_few_toxic_examples(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored_df = (
        queries.toxicity_scores(spark, sample_dir)
        .join(docs, "doc_id")
        .join(labels, "doc_id")
    )
    rows = collect_rows(scored_df.groupBy("lang", "toxic").avg("predicted"))
    flag_rates = {(lang, toxic): rate for lang, toxic, rate in rows}
    for lang in ("de", "en", "es", "fr"):
        assert flag_rates[lang, 1] >= 0.75 and flag_rates[lang, 0] < 0.05, flag_rates


def test_model_is_written_once_compressed_and_deleted_on_scope_exit(spark, model):
    def list_scratch_files():
        return set(Path(get_shared_folder(spark)).glob("scratch-*/value"))

    files_before = list_scratch_files()
    with scratch_scope():
        filtered_df = drop_toxic(
            documents(spark, [example(7001, True), example(7002, False)]), model
        )
        assert filtered_df.count() == 1
        (model_file,) = list_scratch_files() - files_before
        assert model_file.stat().st_size < 0.8 * len(pickle.dumps(model))
    assert list_scratch_files() == files_before


def test_every_distinct_example_is_indexed(model, examples):
    assert sorted(model.example_ids) == [*examples, 500]


def test_held_out_scores_are_accurate_and_calibrated(spark, data_dir):
    corpus_dir = data_dir / "sf0.1"
    scored_df = queries.toxicity_scores(spark, corpus_dir).filter("held_out")
    held_out_df = scored_df.join(read_table(spark, corpus_dir, "labels"), "doc_id")
    score, predicted, toxic = np.array(
        collect_rows(held_out_df, "score", "predicted", "toxic")
    ).T
    assert predicted[toxic == 1].mean() > 0.85 and toxic[predicted == 1].mean() > 0.95
    assert (
        abs(score.mean() - toxic.mean()) < 0.02 and np.mean((score - toxic) ** 2) < 0.02
    )
