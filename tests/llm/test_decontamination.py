"""Decontamination tests. All questions are synthetic and do not come from a real benchmark."""

import re

import pyarrow.parquet as pq
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import get_final_plan, collect_rows
from tillworks.llm import decontamination, queries
from tillworks.llm.decontamination import drop_contaminated, flag_contamination

QUESTION_TEMPLATE = (
    "{} buys {} {} of flour and gives {} {} to {}. "
    "How much flour does {} have left after {} goes home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 12, "kg", 5, "kg", "Bob", "Alice", "Bob"
)
PASSAGE = make_text(1, 60)
BENCHMARK_ITEMS = [
    ORIGINAL_QUESTION,
    PASSAGE,
    "Name the largest moon orbiting there.",
    "12 + 34 + 56 = ? 7 8 9 10 11",
]
BENCHMARK_ITEMS += ["too short", None, "", (1, PASSAGE)]

# Maps each text to its expected (item_id, changed_slots).
CONTAMINATED_TEXTS = {
    f"{make_text(2, 30_000)} {ORIGINAL_QUESTION} {make_text(3, 40)}": (0, 0),
    ORIGINAL_QUESTION.upper(): (0, 0),
    ORIGINAL_QUESTION.lower().replace(" ", " ,\n "): (0, 0),
    ORIGINAL_QUESTION.title(): (0, 0),
    QUESTION_TEMPLATE.format(
        "Émile", "1,200.5", "pounds", "three", "pounds", "Zoe", "Émile", "Zoe"
    ): (0, 8),
    " ".join([make_text(4, 20), *PASSAGE.split()[20:33], make_text(5, 20)]): (1, 0),
    f"{PASSAGE}\n" * 200: (1, 0),
    "so: Name the largest moon orbiting there!": (2, 0),
    "sum 12+34+56 7 8 9 10 11": (3, 0),
}
CLEAN_TEXTS = [
    *EDGE_CASE_TEXTS,
    QUESTION_TEMPLATE.format("Carol", 7, "kg", 2, "kg", "Dan", "Erin", "Frank"),
    QUESTION_TEMPLATE.format("Carol", 7, "kg", 2, "kg", "Carol", "Carol", "Carol"),
    QUESTION_TEMPLATE.format("Carol", 7, "kg", 2, "miles", "Dan", "Carol", "Dan"),
    " ".join([make_text(4, 20), *PASSAGE.split()[20:32], make_text(5, 20)]),
    "too short",
    " ".join(map(str, range(100, 200))),
]


@pytest.fixture
def benchmark(spark):
    return documents(spark, BENCHMARK_ITEMS).toDF("item_id", "text")


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_flags_copies_and_consistent_variants(
    spark, benchmark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = [*CONTAMINATED_TEXTS, *CLEAN_TEXTS]
    flags = flag_contamination(
        with_conflicting_columns(documents(spark, texts)), benchmark
    ).collect()
    actual = {
        texts[f.doc_id]: (f.item_id, f.changed_slots) for f in flags if f.contaminated
    }
    assert len(flags) == len(texts) and actual == CONTAMINATED_TEXTS


def test_matching_tolerates_slot_length_changes_and_inserted_or_deleted_words(spark):
    item_words = make_text(6, 15).split()
    phrase = make_text(7, 8)
    multiword_slot_item = (
        "If Mary Ann walks twenty-five miles, how far does Jean Luc walk?"
    )
    items = [
        ORIGINAL_QUESTION,
        " ".join(item_words),
        multiword_slot_item,
        f"{phrase} {phrase} {make_text(8, 14)}",
    ]
    ann, luc = "Mary Ann", "Jean Luc"
    variant = QUESTION_TEMPLATE.format(
        ann, "one hundred", "kg", "twenty-five", "kg", luc, ann, luc
    )
    # Maps each text to its expected (item_id, matched_tokens, changed_slots, first_token).
    expected = {
        ORIGINAL_QUESTION.replace("Bob", ann): (0, 23, 2, 0),
        f"Big Quiz Night asks: {variant}": (0, 23, 6, 4),
        f"Question: {variant}": (0, 23, 6, 0),
        ORIGINAL_QUESTION.replace("How", "so how"): (0, 23, 0, 0),
        " ".join([*item_words[:7], "really", *item_words[7:]]): (1, 15, 0, 0),
        " ".join([*item_words[:7], *item_words[8:]]): (1, 14, 0, 0),
        "If Bob walks 5 km, how far does Eve walk?": (2, 10, 4, 0),
    }
    inconsistent_variant = QUESTION_TEMPLATE.format(
        "Carol", 7, "kg", 2, "kg", ann, "Erin", luc
    )
    large_gap_text = " ".join([*item_words[:7], make_text(9, 500), *item_words[7:]])
    texts = [*expected, inconsistent_variant, large_gap_text, phrase]
    benchmark = documents(spark, items).toDF("item_id", "text")
    matches = decontamination.find_benchmark_items(documents(spark, texts), benchmark)
    rows = collect_rows(
        matches, "doc_id", "item_id", "matched_tokens", "changed_slots", "first_token"
    )
    assert {texts[row[0]]: row[1:] for row in rows} == expected


def test_drop_preserves_clean_rows_and_handles_null_and_duplicate_ids(spark, benchmark):
    rows = [
        (None, PASSAGE),
        (1, PASSAGE),
        (1, PASSAGE),
        (2, "fine"),
        (2, "fine"),
        (3, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    clean_docs = drop_contaminated(docs, benchmark)
    assert (
        clean_docs.columns == docs.columns
        and sorted(collect_rows(clean_docs, "doc_id", "text")) == rows[3:]
    )


def test_handles_empty_documents_or_benchmark(spark, benchmark):
    assert collect_rows(flag_contamination(documents(spark, []), benchmark)) == []
    flags = flag_contamination(documents(spark, [PASSAGE]), benchmark.limit(0))
    assert collect_rows(flags) == [(0, False, 0, None, 0, 0.0, 0)]


def test_sample_corpus_flags_match_substring_search(
    spark, sample_dir, sample_texts, capsys
):
    def normalize(text):
        return re.sub(r"\W+", " ", text.upper())

    table = pq.read_table(f"{sample_dir}/benchmark.parquet")
    items = list(map(normalize, table["text"].to_pylist()))
    normalized_texts = {
        doc_id: normalize(text) for doc_id, text in sample_texts.items()
    }
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in normalized_texts.items()
    }
    flags = queries.benchmark_contamination(spark, sample_dir)
    assert (
        any(expected.values())
        and dict(collect_rows(flags, "doc_id", "contaminated")) == expected
    )
    assert not re.search("Python|Arrow|Pandas", get_final_plan(flags, capsys))
