"""Best-fit bin packing of documents into training sequences, with greedy pairing of large pieces.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which has
at most `capacity` rows regardless of corpus size. Spark then ranks the pieces of each length and
joins them to the plan. The result is a global packing of the corpus, not a per-partition one.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    struct,
)

from tillworks.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from tillworks.llm.tasks import Columns, map_texts
from tillworks.llm.tokens import SharedTokenizer
from tillworks.scaling.joins import broadcast_if_small
from tillworks.scaling.ordering import SlicedWindow, count_before
from tillworks.sources.scratch import materialize

CAPACITY = 2048


class Run(NamedTuple):
    """Equal-length pieces starting at `first_rank`, assigned `per_sequence` to each sequence."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize and chunk documents into rows of (doc_id, piece, start, length, ids).

    Each document's token ids are followed by `eos_id`. Only documents longer than `capacity` are
    split, and every piece after the first is full. `ids` holds little-endian uint32 values.

    A null or empty text yields only `eos_id`. Every row is treated as a document, even if its id is
    null or duplicated. Other columns are ignored.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = tokenizer.encode(batch["text"], eos_id)
        full_pieces, first_length = np.divmod(np.diff(offsets) - 1, capacity)
        row_indices = np.repeat(np.arange(len(batch)), full_pieces + 1)
        piece = concat_ranges(np.zeros_like(full_pieces), full_pieces + 1)
        length = np.where(piece == 0, first_length[row_indices] + 1, capacity)
        bounds = lengths_to_offsets(length)
        start = bounds[:-1] - offsets[row_indices]
        return (
            batch["doc_id"].take(row_indices),
            piece,
            start,
            length,
            to_binary_array(ids, bounds),
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(docs.select("doc_id", "text"), chunk_batch, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row (doc_id, piece, length, ...) a `sequence_id` and an `offset` within it.

    Pieces longer than a third of `capacity` are paired greedily, the longest with the longest that
    still fits, so at most two share a sequence. The rest are packed by best-fit decreasing. Ties
    are broken by doc_id and piece, and duplicate rows are packed separately. Sequences are numbered
    from 0 and filled contiguously. Existing `sequence_id` and `offset` columns are replaced, and
    others are preserved. Raises ValueError if a length is null or not between 1 and `capacity`.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().head(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    runs = plan_packing(histogram, capacity)

    table = pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(Run._fields)).T), Run._fields
    )
    plan = pieces.sparkSession.createDataFrame(table).select(struct("*").alias("run"))
    rows = pieces.select("length", struct("*").alias("row"))
    window = SlicedWindow(rows, ["length"], [col("row.doc_id"), col("row.piece")])
    index = col("rank") - col("run.first_rank")
    in_run = (
        (col("length") == col("run.length"))
        & (index >= 0)
        & (index < col("run.pieces"))
    )
    sequences_before = call_function("div", index, "run.per_sequence")
    pieces_before = index % col("run.per_sequence")
    return (
        window.scan(rows, rank=count_before())
        .join(broadcast_if_small(plan, len(runs)), in_run)
        .select(
            "row.*",
            (col("run.first_sequence") + sequences_before).alias("sequence_id"),
            (col("run.offset") + pieces_before * col("length")).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, unpadded `ids`, `doc_ids` and `offsets`."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        "length",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Plan the packing of a length histogram. The number of steps does not grow with the counts."""
    plan = _PackingPlan(histogram, capacity)
    plan.match(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        plan.best_fit(length)
    return plan.runs


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same layout and remaining capacity (`gap`)."""

    gap: int
    first: int
    number: int


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.runs: list[Run] = []
        self._histogram = histogram
        self._left = dict(histogram)
        self._capacity = capacity
        self._unfilled: list[_SequenceGroup] = []
        self._opened = 0

    def match(self, lengths: list[int]) -> None:
        """Assign pieces to new sequences, in pairs where they fit. `lengths` must be ascending."""
        while lengths:
            longest = lengths[-1]
            available = self._left[longest]
            candidates = lengths if available > 1 else lengths[:-1]
            n_fitting = bisect_right(candidates, self._capacity - longest)
            selected = [longest, candidates[n_fitting - 1]] if n_fitting else [longest]
            n_sequences = min(
                self._left[length] // selected.count(length) for length in selected
            )
            group = self._open(n_sequences)
            for length in selected:
                group = self._put(group, length, 1)
                if not self._left[length]:
                    lengths.remove(length)
            self._keep(group)

    def best_fit(self, length: int) -> None:
        """Place each piece of `length` in the smallest gap that fits it.

        That gap remains the best fit until it is too small, so pieces can be placed in bulk.
        """
        while remaining := self._left[length]:
            best_index = bisect_left(self._unfilled, (length,))
            if best_index < len(self._unfilled):
                gap, first_id, n_sequences = self._unfilled.pop(best_index)
            else:
                gap, first_id, n_sequences = self._open(
                    -(-remaining // (self._capacity // length))
                )
            per_sequence = min(gap // length, remaining)
            n_used = min(n_sequences, remaining // per_sequence)
            self._keep(
                self._put(_SequenceGroup(gap, first_id, n_used), length, per_sequence)
            )
            self._keep(_SequenceGroup(gap, first_id + n_used, n_sequences - n_used))

    def _open(self, n_sequences: int) -> _SequenceGroup:
        self._opened += n_sequences
        return _SequenceGroup(self._capacity, self._opened - n_sequences, n_sequences)

    def _put(
        self, group: _SequenceGroup, length: int, per_sequence: int
    ) -> _SequenceGroup:
        n_placed = self._histogram[length] - self._left[length]
        n_pieces = group.number * per_sequence
        offset = self._capacity - group.gap
        self.runs.append(
            Run(length, n_placed, n_pieces, group.first, per_sequence, offset)
        )
        self._left[length] -= n_pieces
        return group._replace(gap=group.gap - length * per_sequence)

    def _keep(self, group: _SequenceGroup) -> None:
        if group.gap and group.number:
            insort(self._unfilled, group)
