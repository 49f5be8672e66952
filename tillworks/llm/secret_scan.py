"""Credential detection using regex patterns and formats learned from labelled examples.

A probabilistic automaton is fitted for each kind of credential. Every long token is a candidate,
scored by the log-odds of its best format against two baselines: an ordinary word and random
characters. This detects keys even without a nearby keyword. Substrings delimited by slashes and
dots are also candidates, which catches keys embedded in paths and URLs.
"""

import math
import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_list, isnotnull, length

from tillworks.llm.automata import Automaton, infer_automaton
from tillworks.llm.corpus import sample_per_group
from tillworks.llm.tasks import Columns, map_texts, make_text_udf

# Span kinds, in tie-break order for spans with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
LEARNED = "learned"

# Label for negative (non-credential) examples.
ORDINARY = "ordinary"

EXAMPLES_PER_KIND = 1000
MAX_EXAMPLE_LENGTH = 256
MIN_LOG_ODDS = 8.0
MIN_ASSIGNED_LENGTH = 12
REDACTION = "[REDACTED]"

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")
_LONG_TOKEN = re.compile(f"[A-Za-z0-9+/_.-]{{{MIN_ASSIGNED_LENGTH - 2},}}={{0,2}}")
_SEPARATOR = re.compile("[/.]")
_WORDS = re.compile("(?:[A-Z]?[a-z]{2,}+[_./-]*+)++|(?:[A-Z]++[_./-]*+)++")
_ALPHABETS = [
    set(string.digits),
    set(string.ascii_lowercase),
    set(string.ascii_uppercase),
]
_KIND_PRIORITY = {kind: rank for rank, kind in enumerate([*PATTERN_KINDS, LEARNED])}


class Span(NamedTuple):
    """A half-open range [start, end) of code points."""

    kind: str
    start: int
    end: int

    def secret_range(self, text: str) -> tuple[int, int]:
        """Return the credential's range: the value for an assignment, otherwise the whole span."""
        if self.kind == "assign":
            return _ASSIGNMENT.match(text, self.start).span(2)
        return self.start, self.end

    def secret(self, text: str) -> str:
        return text[slice(*self.secret_range(text))]


@dataclass(frozen=True)
class SecretFormats:
    """Automata for each credential kind and for ordinary words, plus the detection threshold."""

    formats: dict[str, Automaton]
    ordinary: Automaton
    min_log_odds: float = MIN_LOG_ODDS
    max_example_length: int = MAX_EXAMPLE_LENGTH

    def score(self, value: str) -> tuple[str | None, float | None]:
        """Return the most likely format and its log-odds, or (None, None) if no format matches."""
        likelihoods = (
            (model.log_likelihood(value), kind) for kind, model in self.formats.items()
        )
        likelihood, kind = max(likelihoods, default=(-math.inf, None))
        if likelihood == -math.inf:
            return None, None
        return kind, likelihood - max(
            self.ordinary.log_likelihood(value), _uniform_log_likelihood(value)
        )

    def spans(self, text: str) -> list[Span]:
        """Return all regex matches and all candidates that score at least `min_log_odds`."""
        tokens = _find_long_tokens(text)
        learned = (
            Span(LEARNED, token.start() + start, token.start() + end)
            for token in tokens
            for start, end in self._keys_in(token[0].rstrip("."))
        )
        return sorted(
            [*_find_pattern_spans(text, tokens), *learned], key=_span_sort_key
        )

    def _is_key(self, value: str) -> bool:
        return (self.score(value)[1] or -math.inf) >= self.min_log_odds

    def _keys_in(self, token: str) -> list[tuple[int, int]]:
        """Return the full range if `token` is a key, else its key ranges with overlaps merged."""
        if self._is_key(token):
            return [(0, len(token))]
        ranges = []
        for start, end in _parts(token, self.max_example_length):
            prev_end = ranges[-1][1] if ranges else 0
            if end > prev_end and self._is_key(token[start:end]):
                ranges.append((ranges.pop()[0] if start < prev_end else start, end))
        return ranges


def label_credentials(docs: DataFrame) -> DataFrame:
    """Extract (kind, value) training examples: regex matches, plus long words as ORDINARY."""

    def extract_examples(text: str) -> Iterator[tuple[str, str]]:
        tokens = _find_long_tokens(text)
        spans = _find_pattern_spans(text, tokens)
        yield from ((span.kind, span.secret(text).rstrip(".")) for span in spans)
        if not spans:
            yield from (
                (ORDINARY, t[0].rstrip(".")) for t in tokens if _WORDS.fullmatch(t[0])
            )

    def label_batch(batch: pa.RecordBatch) -> Columns:
        return list(
            zip(
                *{
                    pair
                    for text in batch["text"].to_pylist()
                    for pair in extract_examples(text)
                }
            )
        )

    return map_texts(docs.select("text"), label_batch, "kind string, value string")


def learn_formats(
    credentials: DataFrame,
    examples_per_kind: int = EXAMPLES_PER_KIND,
    max_example_length: int = MAX_EXAMPLE_LENGTH,
    min_log_odds: float = MIN_LOG_ODDS,
) -> SecretFormats:
    """Infer one format per kind from labelled (kind, value) rows.

    Each fit uses at most `examples_per_kind` distinct values, sampled by hash from those with up
    to `max_example_length` characters. Null and empty values are skipped. With no examples, no
    formats are learned and detection relies on the regex patterns alone.
    """
    is_valid = isnotnull("kind") & length("value").between(1, max_example_length)
    examples = credentials.select("kind", "value").filter(is_valid)
    by_kind = sample_per_group(examples, "kind", examples_per_kind).groupBy("kind")
    sample = by_kind.agg(collect_list("value"))
    formats = {kind: infer_automaton(values) for kind, values in sample.collect()}
    ordinary = formats.pop(ORDINARY, infer_automaton([]))
    return SecretFormats(formats, ordinary, min_log_odds, max_example_length)


def scan_secrets(docs: DataFrame, formats: SecretFormats) -> DataFrame:
    """Add a `secrets` column of (kind, start, end, format, log_odds) spans, sorted by start.

    The regex kinds are `assign`, a value of 12 or more characters assigned to a name such as
    password or token; `access`, a cloud access key id; and `hex`, 16 or more hexadecimal digits.
    Tokens that match an inferred format have kind `learned`. Spans of different kinds may overlap,
    so a regex match is also reported as `learned` if a format confirms it. For assignments, the
    format and log-odds refer to the assigned value.

    Rows are scanned independently, regardless of doc_id. Null or empty text has no spans. An
    existing `secrets` column is overwritten, and all other columns are preserved.
    """
    formats_bc = docs.sparkSession.sparkContext.broadcast(formats)

    def scan_text(text: str) -> list[tuple]:
        model = formats_bc.value
        return [(*span, *model.score(span.secret(text))) for span in model.spans(text)]

    scan_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: [list(map(scan_text, texts.to_pylist()))],
        "spans array<struct<kind string, start long, end long, format string, log_odds double>>",
    )
    return docs.withColumn("secrets", scan_udf("text")["spans"])


def redact_secrets(
    docs: DataFrame, formats: SecretFormats, placeholder: str = REDACTION
) -> DataFrame:
    """Replace the secrets that `scan_secrets` detects with `placeholder`, merging overlaps.

    Only the value of an assignment is redacted. All rows and columns are preserved, and null text
    stays null. If an `n_chars` column exists, it is updated for redacted rows.
    """
    formats_bc = docs.sparkSession.sparkContext.broadcast(formats)

    def redact_text(text: str) -> str | None:
        segments, position = [], 0
        for start, end in sorted(
            span.secret_range(text) for span in formats_bc.value.spans(text)
        ):
            if start >= position:
                segments.append(text[position:start])
            position = max(position, end)
        return placeholder.join([*segments, text[position:]]) if segments else None

    redact_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: [list(map(redact_text, texts.to_pylist()))],
        "changed string",
    )
    redacted = redact_udf("text")["changed"]
    new_values = {"text": redacted, "n_chars": length(redacted)}
    update_columns = new_values.keys() & set(docs.columns)
    return docs.withColumns(
        {name: coalesce(new_values[name], name) for name in update_columns}
    )


def _find_long_tokens(text: str) -> list[re.Match]:
    """Return tokens of at least MIN_ASSIGNED_LENGTH characters, including `=` padding."""
    return [
        token
        for token in _LONG_TOKEN.finditer(text)
        if len(token[0]) >= MIN_ASSIGNED_LENGTH
    ]


def _parts(token: str, max_example_length: int) -> Iterator[tuple[int, int]]:
    """Yield long separator-delimited subranges of `token`, ordered by start, then longest first.

    Keys can contain separators, so a range may span them up to `max_example_length` characters.
    """
    ends = [
        *(separator.start() for separator in _SEPARATOR.finditer(token)),
        len(token),
    ]
    for i, start in enumerate([0, *(end + 1 for end in ends[:-1])]):
        candidate_ends = ends[i : bisect_right(ends, start + max_example_length, i + 1)]
        for end in reversed(candidate_ends):
            if MIN_ASSIGNED_LENGTH <= end - start < len(token):
                yield start, end


def _find_pattern_spans(text: str, long_tokens: list[re.Match]) -> list[Span]:
    assignments = _ASSIGNMENT.finditer(text) if "=" in text or ":" in text else ()
    long_assignments = (
        match for match in assignments if len(match[2]) >= MIN_ASSIGNED_LENGTH
    )
    hex_runs = (
        run for token in long_tokens for run in _HEX.finditer(text, *token.span())
    )
    return [
        *(Span("assign", *match.span()) for match in long_assignments),
        *(Span("access", *match.span()) for match in _ACCESS_KEY.finditer(text)),
        *(Span("hex", *match.span()) for match in hex_runs),
    ]


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span.start, _KIND_PRIORITY[span.kind]


def _uniform_log_likelihood(value: str) -> float:
    """Return the log-likelihood of `value` as uniform draws from its character classes.

    Includes a term for the end of the string.
    """
    used_chars = set(value)
    alphabet = used_chars.union(*(chars for chars in _ALPHABETS if used_chars & chars))
    return -len(value) * math.log(max(len(alphabet), 1)) - math.log(len(value) + 1) - 1
