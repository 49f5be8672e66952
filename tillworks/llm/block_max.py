"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, SIGIR 2011).

Examples are partitioned into blocks of consecutive ids, and each term stores its maximum weight
per block. Multiplying these maxima by the query weights gives an upper bound on a block's scores.
Blocks are scored in descending order of bound until no remaining bound reaches the k-th best score.
"""

from dataclasses import dataclass

import numpy as np

from tillworks.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

BLOCK_SIZE = 128
INITIAL_BLOCKS = 4

# Round scores so that ties do not depend on floating-point summation order.
DIGITS = 12


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings (example, weight) grouped into runs by term and block, with each run's max weight.

    Only non-empty runs are stored. The runs for term `n` start at `first_runs[n]`.
    """

    block_count: int
    first_runs: np.ndarray
    blocks: np.ndarray
    maxima: np.ndarray
    offsets: np.ndarray
    examples: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        term_count: int,
    ) -> "BlockMaxIndex":
        """Index a ragged array whose rows hold distinct terms with positive weights."""
        examples = offsets_to_row_indices(offsets)
        block_count = -(-(len(offsets) - 1) // BLOCK_SIZE)
        run_keys = terms.astype(np.int64) * block_count + examples // BLOCK_SIZE
        order = np.argsort(run_keys, kind="stable")
        run_starts = np.flatnonzero(np.diff(run_keys[order], prepend=-1))
        return cls(
            block_count,
            lengths_to_offsets(
                np.bincount(terms[order[run_starts]], minlength=term_count)
            ),
            (examples[order[run_starts]] // BLOCK_SIZE).astype(np.int32),
            np.maximum.reduceat(weights[order], run_starts),
            np.append(run_starts, len(order)),
            examples[order].astype(np.int32),
            weights[order],
        )

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple:
        """Return (ids, scores) of the top `k` examples scoring above 0. The lowest id wins ties."""
        starts = self.first_runs[terms]
        lengths = self.first_runs[terms + 1] - starts
        runs = concat_ranges(starts, lengths)
        weights = weights.repeat(lengths)
        bounds = np.bincount(self.blocks[runs], weights * self.maxima[runs])
        pending = np.argsort(-bounds)[: np.count_nonzero(bounds)]
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        threshold = 10.0**-DIGITS
        batch_size = INITIAL_BLOCKS
        while len(pending):
            batch_ids, batch_scores = self.score_blocks(
                runs, weights, pending[:batch_size]
            )
            mask = batch_scores >= threshold
            ids = np.append(ids, batch_ids[mask])
            scores = np.append(scores, batch_scores[mask])
            top_k = np.lexsort([ids, -scores])[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 3 * batch_size
            if len(ids) == k:
                threshold = scores[-1]
                pending = pending[bounds[pending] + 10.0**-DIGITS >= threshold]
        return ids, scores

    def score_blocks(
        self, runs: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple:
        """Return ids and exact scores of examples in `blocks` that match the weighted `runs`."""
        block_indices = np.full(self.block_count, -1)
        block_indices[blocks] = np.arange(len(blocks))
        block_indices = block_indices.take(self.blocks[runs])
        (selected,) = (block_indices >= 0).nonzero()
        starts = self.offsets[runs[selected]]
        lengths = self.offsets[runs[selected] + 1] - starts
        postings = concat_ranges(starts, lengths)
        bins = (block_indices[selected] * BLOCK_SIZE).repeat(lengths) + self.examples[
            postings
        ] % BLOCK_SIZE
        scores = np.bincount(
            bins, weights[selected].repeat(lengths) * self.weights[postings]
        )
        (matched,) = (scores > 0).nonzero()
        block_index, block_offset = np.divmod(matched, BLOCK_SIZE)
        return blocks[block_index] * BLOCK_SIZE + block_offset, scores[matched].round(
            DIGITS
        )
