"""Per-task similarity join of count-vector index tiles: traverse their trees, then verify."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.llm.arrays import offsets_to_row_indices, take_rows
from tillworks.llm.count_tree import CountTree, is_similar
from tillworks.llm.tasks import Columns, map_batches

TOKENS_PER_BATCH = 1 << 11
ROWS_PER_BATCH = 1 << 16


def find_similar_pairs(meetings: DataFrame, least: Fraction) -> DataFrame:
    """Return the pairs (low, high, overlap, similarity) that meet the similarity threshold `least`.

    Each input row is a tile pair (low_points, high_points). A null `high_points` means a self-join.
    """
    schema = "low long, high long, overlap long, similarity double"
    return map_batches(
        meetings, partial(_process_tile_pairs, _to_pair_columns, least), schema
    )


def spanning_forests(meetings: DataFrame, least: Fraction) -> DataFrame:
    """Reduce each tile pair's `find_similar_pairs` result to one row (a, b, links) per matched set.

    Within that tile pair, set `a` is in the component rooted at `b` and matches `links` documents.
    """
    schema = "a long, b long, links long"
    return map_batches(
        meetings, partial(_process_tile_pairs, _to_spanning_forest, least), schema
    )


class _Tile:
    """The points of one tile, held in memory by a task."""

    def __init__(self, points: pa.StructArray):
        ids, sizes, copies, counts, tokens = points.flatten()
        self.ids = ids.to_numpy()
        self.sizes = sizes.to_numpy()
        self.copies = copies.to_numpy()
        self.tree = CountTree.build(
            counts.flatten().to_numpy().reshape(len(ids), -1), self.sizes
        )
        self._tokens = np.column_stack(
            [field.to_numpy() for field in tokens.flatten().flatten()]
        )
        self._offsets = tokens.offsets.to_numpy() - tokens.offsets[0].as_py()

    def entries(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the arrays (index into `points`, token, weight) for all tokens of `points`."""
        tokens, offsets = take_rows(self._tokens, self._offsets, points)
        return offsets_to_row_indices(offsets), *tokens.T


@dataclass(frozen=True)
class _TileMatches:
    """Point `ours[n]` of tile `one` and `theirs[n]` of `other` share `overlaps[n]` shingles."""

    one: _Tile
    other: _Tile
    ours: np.ndarray
    theirs: np.ndarray
    overlaps: np.ndarray


def _process_tile_pairs(
    report: Callable[[_TileMatches], Columns],
    least: Fraction,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    """Match each tile pair, convert the matches to columns with `report`, and yield in batches."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for low, high in zip(batch["low_points"], batch["high_points"]):
            left = _Tile(low.values)
            buffer.append(
                report(
                    _match_tiles(
                        left, _Tile(high.values) if high.is_valid else left, least
                    )
                )
            )
            buffered_rows += len(buffer[-1][0]) + 1
            if buffered_rows >= ROWS_PER_BATCH:
                yield [np.concatenate(column) for column in zip(*buffer)]
                buffer, buffered_rows = [], 0
    yield [np.concatenate(column) for column in zip(*buffer)]


def _match_tiles(left: _Tile, right: _Tile, least: Fraction) -> _TileMatches:
    left_idx, right_idx = left.tree.candidates(right.tree, least)
    if left is right:
        left_idx, right_idx = (
            left_idx[left_idx < right_idx],
            right_idx[left_idx < right_idx],
        )
    overlaps = _exact_overlaps(left, left_idx, right, right_idx)
    is_match = is_similar(overlaps, left.sizes[left_idx], right.sizes[right_idx], least)
    return _TileMatches(
        left, right, left_idx[is_match], right_idx[is_match], overlaps[is_match]
    )


def _exact_overlaps(
    left: _Tile, left_idx: np.ndarray, right: _Tile, right_idx: np.ndarray
) -> np.ndarray:
    """Compute each candidate pair's exact overlap as a matrix product over the shared tokens."""
    rows = np.flatnonzero(np.bincount(left_idx))
    columns = np.flatnonzero(np.bincount(right_idx))
    row_idx, left_tokens, weights = left.entries(rows)
    column_idx, right_tokens, _ = right.entries(columns)
    vocabulary, codes = np.unique(np.r_[left_tokens, right_tokens], return_inverse=True)
    codes_by_side = np.split(codes, [len(left_tokens)])
    is_shared = np.logical_and(
        *(np.bincount(side, minlength=len(vocabulary)) for side in codes_by_side)
    )
    shared_idx = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    (left_batch, left_offset), (right_batch, right_offset) = (
        np.divmod(shared_idx[side], TOKENS_PER_BATCH) for side in codes_by_side
    )

    overlaps = np.zeros((len(rows), len(columns)))
    batch_size = min(is_shared.sum(), TOKENS_PER_BATCH)
    for batch in range(left_batch.max(initial=-1) + 1):
        weighted = np.zeros((len(rows), batch_size))
        indicator = np.zeros((batch_size, len(columns)))
        left_mask = left_batch == batch
        right_mask = right_batch == batch
        weighted[row_idx[left_mask], left_offset[left_mask]] = weights[left_mask]
        indicator[right_offset[right_mask], column_idx[right_mask]] = 1
        overlaps += weighted @ indicator
    return overlaps[
        np.searchsorted(rows, left_idx), np.searchsorted(columns, right_idx)
    ].astype(np.int64)


def _to_pair_columns(links: _TileMatches) -> Columns:
    ids = links.one.ids[links.ours], links.other.ids[links.theirs]
    union_sizes = (
        links.one.sizes[links.ours] + links.other.sizes[links.theirs] - links.overlaps
    )
    return (
        np.minimum(*ids),
        np.maximum(*ids),
        links.overlaps,
        links.overlaps / union_sizes,
    )


def _to_spanning_forest(links: _TileMatches) -> Columns:
    ids = np.r_[links.one.ids, links.other.ids]
    copies = np.r_[links.one.copies, links.other.copies]
    right_idx = links.theirs + (0 if links.one is links.other else len(links.one.ids))
    src = np.r_[links.ours, right_idx]
    dst = np.r_[right_idx, links.ours]
    roots = np.arange(len(ids))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        for _ in range(len(ids).bit_length()):
            roots = roots[roots]
    counts = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
    return ids[counts > 0], ids[roots[counts > 0]], counts[counts > 0]
