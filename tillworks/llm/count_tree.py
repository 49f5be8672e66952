"""An R-tree over count vectors that prunes candidate set pairs without comparing their members.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The sum
of the element-wise minima of two vectors is an upper bound on the sets' overlap. The same sum over
the upper corners of two bounding boxes bounds every pair of points inside them (Zhang, Wu, Wang and
Xing, TKDE 2020).
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tillworks.llm.arrays import concat_ranges

FANOUT = 8
PAIR_BATCH_SIZE = 1 << 15


def is_similar(overlap, left_size, right_size, threshold: Fraction):
    """Check Jaccard similarity >= `threshold` in integer arithmetic, on arrays or columns."""
    union = left_size + right_size - overlap
    return overlap * threshold.denominator >= union * threshold.numerator


@dataclass(frozen=True)
class CountTree:
    """A packed R-tree. Level 0 holds the points, and node `n`'s children start at `n * FANOUT`.

    Each node stores only what the bound needs: its box's upper corner and minimum set size.
    """

    point_order: np.ndarray
    corners: list[np.ndarray]
    smallest: list[np.ndarray]

    @classmethod
    def build(cls, counts: np.ndarray, sizes: np.ndarray) -> "CountTree":
        order = _sort_tile_order(counts, np.arange(len(counts)))
        corners = [counts[order]]
        min_sizes = [sizes[order]]
        while len(corners[-1]) > 1:
            child_starts = np.arange(0, len(corners[-1]), FANOUT)
            corners.append(np.maximum.reduceat(corners[-1], child_starts))
            min_sizes.append(np.minimum.reduceat(min_sizes[-1], child_starts))
        return cls(order, corners, min_sizes)

    def candidates(
        self, other: "CountTree", threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse both trees and return point pairs whose similarity bound meets `threshold`."""
        left = right = np.zeros(1, np.int64)
        left_level = len(self.corners) - 1
        right_level = len(other.corners) - 1
        while True:
            left_corners = self.corners[left_level]
            right_corners = other.corners[right_level]
            bound = _overlap_upper_bound(left_corners, left, right_corners, right)
            sizes = self.smallest[left_level][left], other.smallest[right_level][right]
            is_candidate = is_similar(bound, *sizes, threshold)
            left = left[is_candidate]
            right = right[is_candidate]
            if left_level == right_level == 0:
                return self.point_order[left], other.point_order[right]
            if left_level >= right_level:
                left_level -= 1
                left, right = _expand_children(
                    left, right, len(self.corners[left_level])
                )
            else:
                right_level -= 1
                right, left = _expand_children(
                    right, left, len(other.corners[right_level])
                )


def _sort_tile_order(counts: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the sort-tile order, recursively splitting the widest axis into full subtrees."""
    if len(points) <= FANOUT:
        return points
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(points):
        subtree_size *= FANOUT
    split_axis = np.ptp(counts[points], axis=0).argmax()
    points = points[np.argsort(counts[points, split_axis], kind="stable")]
    tiles = np.split(points, range(subtree_size, len(points), subtree_size))
    return np.concatenate([_sort_tile_order(counts, tile) for tile in tiles])


def _expand_children(
    nodes: np.ndarray, paired_nodes: np.ndarray, level_size: int
) -> tuple:
    child_counts = np.minimum(FANOUT, level_size - nodes * FANOUT)
    return concat_ranges(nodes * FANOUT, child_counts), np.repeat(
        paired_nodes, child_counts
    )


def _overlap_upper_bound(
    corners: np.ndarray,
    nodes: np.ndarray,
    other_corners: np.ndarray,
    other_nodes: np.ndarray,
) -> np.ndarray:
    bound = np.empty(len(nodes), np.int64)
    for start in range(0, len(nodes), PAIR_BATCH_SIZE):
        batch = slice(start, start + PAIR_BATCH_SIZE)
        bound[batch] = np.minimum(
            corners[nodes[batch]], other_corners[other_nodes[batch]]
        ).sum(axis=1)
    return bound
