import hashlib
import re

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_final_plan, collect_rows
from tillworks.llm.fingerprints import (
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    merkle_tree,
)

PARAGRAPHS = [make_text(n, 12) for n in range(200)]


def expected_root_hash(text):
    def digest(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        leaf = digest("paragraph", paragraph)[:32]
        sections[-1] += leaf
        if not paragraph or leaf[0] in "01":
            sections.append("")
    return digest(
        "root", "".join(digest("section", leaves)[:32] for leaves in sections if leaves)
    )


def test_root_hashes_match_reference_without_python_udfs_or_shuffles(spark, capsys):
    long_texts = [
        separator.join(map(str, range(100_000))) for separator in ("\n", ", ")
    ]
    similar_texts = [
        "\n",
        "a\nb",
        "b\na",
        "a\nb\n",
        "a. b",
        "a. \nb",
        "a. ",
        "a.",
        "$0, \\1。😀，x",
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *similar_texts, *long_texts]),
        *[(None, "x")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    roots = fingerprint_documents(docs).select("doc_id", "tree.root")
    actual = collect_rows(roots)
    assert_same_rows(
        actual, [(doc_id, expected_root_hash(text)) for doc_id, text in rows]
    )
    assert len({root for _, root in actual}) == len({text or "" for _, text in rows})
    assert not re.search("Python|Arrow|Exchange", get_final_plan(roots, capsys))


def test_similarity_is_fraction_of_text_in_shared_paragraphs(spark):
    cases = [
        (0, "abc\nd", "abc\nd"),
        (1, None, ""),
        (2, "a", "b"),
        (3, "abc\nd", "x\nyyy\nabc"),
    ]
    pairs = documents(spark, cases, ["other"])
    similarities = dict(
        collect_rows(
            pairs, "doc_id", tree_similarity(merkle_tree("text"), merkle_tree("other"))
        )
    )
    assert similarities == pytest.approx({0: 1, 1: 1, 2: 0, 3: 2 * 4 / (6 + 10)})


def test_small_edit_in_long_paragraph_keeps_similarity_high(spark):
    text, edited = (
        ". ".join([*PARAGRAPHS[:99], word, *PARAGRAPHS[99:]]) for word in ("a", "b")
    )
    pair = documents(spark, [(0, text, edited)], ["other"])
    [(similarity,)] = collect_rows(
        pair, tree_similarity(merkle_tree("text"), merkle_tree("other"))
    )
    assert similarity == pytest.approx(1 - len("a. ") / (len(text) + 1))


def test_insertion_preserves_other_section_hashes(spark):
    texts = ["\n".join(PARAGRAPHS), "\n".join(["new", *PARAGRAPHS])]
    (old_hashes,), (new_hashes,) = collect_rows(
        fingerprint_documents(documents(spark, texts)), "tree.sections.hash"
    )
    assert len(old_hashes) > 10 and len(set(old_hashes) ^ set(new_hashes)) <= 2


def test_tree_diff_locates_edited_paragraphs(spark):
    edited = [
        *PARAGRAPHS[:20],
        "é😀 added",
        *PARAGRAPHS[20:90],
        "changed",
        *PARAGRAPHS[91:199],
    ]
    old = {
        1: "\n".join(PARAGRAPHS),
        2: "same",
        3: None,
        4: "a\nb",
        5: "gone",
        None: "x",
    }
    new = {1: "\n".join(edited), 2: "same", 3: "filled", 4: "a\nb\na", None: "y"}
    before, after = (
        fingerprint_documents(documents(spark, [*t.items()] * 2)) for t in (old, new)
    )
    edits = [
        (
            doc_id,
            change,
            (old if change == "removed" else new)[doc_id] or "",
            start,
            end,
        )
        for doc_id, change, _, start, end in collect_rows(locate_edits(before, after))
    ]
    assert_same_rows(
        [
            (doc_id, change, text[start:end])
            for doc_id, change, text, start, end in edits
        ],
        [
            *((1, "added", text) for text in ("é😀 added", "changed")),
            *((1, "removed", PARAGRAPHS[n]) for n in (90, 199)),
            *[(3, "removed", ""), (3, "added", "filled"), (4, "added", "a")],
        ],
    )


def test_locates_edits_at_clause_level(spark):
    texts = {
        "removed": "Same line.\n\né😀 stays, this goes; that stays. Old end\nLast, line",
        "added": "Same line.\n\né😀 stays, that stays. 新，New end\nLast, line",
    }
    before, after = (
        fingerprint_documents(documents(spark, [text])) for text in texts.values()
    )
    edits = collect_rows(
        locate_edits(before, after, by_clause=True), "change", "start", "end"
    )
    assert_same_rows(
        [(change, texts[change][start:end]) for change, start, end in edits],
        [
            *(("removed", text) for text in ("this goes; ", "Old end")),
            *(("added", text) for text in ("新，", "New end")),
        ],
    )


def test_empty_input_produces_no_trees_or_edits(spark):
    trees = fingerprint_documents(documents(spark, []))
    assert collect_rows(trees) == collect_rows(locate_edits(trees, trees)) == []
