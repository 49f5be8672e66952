"""All credentials in this module are synthetic, randomly generated strings."""

import hashlib
import math
import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tillworks.llm import queries, secret_scan
from tillworks.llm.automata import infer_automaton
from tillworks.llm.secret_scan import SecretFormats

ASSIGNMENT = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PATTERNS = {
    "assign": (ASSIGNMENT, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
FRAGMENTS = [
    *"=: \"'.é😀\n",
    "Token",
    "apikey",
    "ſecret",
    "AKIA",
    "ABCDEFG",
    "0123abcd",
    "xyz_/",
]


def made_up(
    seed, prefix="demo_", alphabet=string.ascii_letters + string.digits, length=30
):
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def expected_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert SecretFormats({}, infer_automaton([])).spans(text) == expected_pattern_spans(
        text
    )


def test_assignment_span_includes_name_but_secret_is_value_only():
    text = "😀 Token = '0123456789abcdef' passwd=short"
    spans = SecretFormats({}, infer_automaton([])).spans(text)
    assert spans == [("assign", 2, 27), ("hex", 11, 27)]
    assert {span.secret(text) for span in spans} == {"0123456789abcdef"}


def test_state_merging_recovers_grammar_and_probabilities():
    rng = random.Random(1)
    automaton = infer_automaton(
        "-+" * int(rng.expovariate(math.log(2))) for _ in range(3000)
    )
    assert len(automaton.steps) == 2
    probs = [math.exp(automaton.log_likelihood("-+" * n)) for n in range(60)]
    assert sum(probs) == pytest.approx(1) and probs[:2] == pytest.approx(
        [0.5, 0.25], abs=0.02
    )
    assert automaton.log_likelihood("-") == automaton.log_likelihood("+-") == -math.inf


def test_formats_match_unseen_keys_and_reject_lookalikes():
    automaton = infer_automaton(map(made_up, range(300)))
    formats = SecretFormats({"demo": automaton}, infer_automaton([]))
    assert len(formats.formats["demo"].steps) < 15
    assert sum(bool(formats.spans(made_up(n))) for n in range(1000, 1200)) >= 198
    non_secrets = [made_up(n, prefix) for n in range(100) for prefix in ("", "memo_")]
    non_secrets += "demo_configuration_loader_factory internationalisation docs/a/index.html".split()
    assert not formats.spans(" ".join(non_secrets))


@pytest.mark.parametrize("tail", ["", "==", "/v2.k9"])
@pytest.mark.parametrize("length", [7, 10, 30])
def test_detects_short_keys_and_keys_inside_paths(length, tail):
    key, *examples = (made_up(n, length=length) + tail for n in range(300))
    formats = SecretFormats({"demo": infer_automaton(examples)}, infer_automaton([]))
    for template in (
        "use {} now",
        "https://host.test/hooks/{}",
        "a/{}/send",
        "old.{}.json",
    ):
        text = template.format(key)
        assert [text[start:end] for _, start, end in formats.spans(text)] == [key]
        assert not formats.spans(template.format(made_up(0, "memo_", length=length)))


def test_formats_learned_from_assignments_detect_and_redact_bare_keys(spark):
    bare_key = made_up("bare")
    hex_key = made_up(1, "", "0123456789abcdef")
    rows = [(n, f"{make_text(n, 9)} api_key = '{made_up(n)}'") for n in range(100, 200)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"😀 {bare_key}."),
        (None, f"😀 {bare_key}."),
    ]
    rows += [
        (50, f"{make_text(1, 50_000)} token={hex_key} end"),
        (51, "uncharacteristically long"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    formats = secret_scan.learn_formats(secret_scan.label_credentials(docs))

    scanned = secret_scan.scan_secrets(docs, formats).collect()
    assert len(scanned) == len(rows)
    for row in scanned:
        matches = re.finditer(rf"demo_\w+|{hex_key}", row.text or "")
        learned_spans = [("learned", *match.span()) for match in matches]
        assert [span[:3] for span in row.secrets] == expected_pattern_spans(
            row.text
        ) + learned_spans

    redacted_df = secret_scan.redact_secrets(docs, formats)
    texts = dict(collect_rows(redacted_df, "doc_id", "text"))
    assert redacted_df.columns == docs.columns
    assert [texts[n] for n in range(len(EDGE_CASE_TEXTS))] == EDGE_CASE_TEXTS
    assert texts[None] == "😀 [REDACTED]." and texts[50].endswith(
        " token=[REDACTED] end"
    )


def test_learns_no_formats_from_empty_table(spark):
    docs = documents(spark, [])
    formats = secret_scan.learn_formats(secret_scan.label_credentials(docs))
    assert (
        formats.formats == {}
        and collect_rows(secret_scan.scan_secrets(docs, formats)) == []
    )


def test_reports_all_pattern_spans_in_sample_corpus(spark, sample_dir, sample_texts):
    rows = queries.secret_spans(spark, sample_dir).collect()
    assert len(rows) == len(sample_texts) and any(row.n_learned for row in rows)
    for row in rows:
        spans = expected_pattern_spans(sample_texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        # Learned formats confirm some pattern matches and flag nothing in documents without one.
        assert re.sub(r",learned:\d+:\d+", "", row.spans) == serialized_spans
