"""The epsilon grid order join of two intervals of unit vectors, within one task.

See Böhm et al., "Epsilon grid order: an algorithm for the similarity join on massive
high-dimensional data" (2001).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np

# Intervals up to this size are compared with a single matrix multiplication.
LEAF_VECTORS = 512
# Tolerance added to squared distances, well above the rounding error of float32 coordinates.
_ROUNDING_TOLERANCE = 1e-4


def cosine_to_epsilon(min_cosine: float) -> float:
    """Convert a cosine threshold to a distance between unit vectors, allowing for rounding."""
    return math.sqrt(2 - 2 * min_cosine + _ROUNDING_TOLERANCE)


class Interval:
    """Consecutive grid-ordered points starting at row `start`, projected onto the leading axes.

    Projection never increases distances, so pruning on these coordinates cannot drop a match.
    """

    def __init__(self, coordinates: np.ndarray, start: int = 0):
        self.coordinates = coordinates.astype(np.float32, copy=False)
        self.start = start
        self.low, self.high = self.coordinates.min(axis=0), self.coordinates.max(axis=0)

    def __len__(self) -> int:
        return len(self.coordinates)

    @cached_property
    def halves(self) -> tuple[Interval, Interval]:
        first, second = np.array_split(self.coordinates, 2)
        return Interval(first, self.start), Interval(second, self.start + len(first))

    @cached_property
    def _factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Matrices such that `a._factors[0] @ b._factors[1]` gives pairwise squared distances."""
        squared_norms = (self.coordinates**2).sum(axis=1)
        ones = np.ones_like(squared_norms)
        return (
            np.column_stack([-2 * self.coordinates, squared_norms, ones]),
            np.vstack([self.coordinates.T, ones, squared_norms]),
        )

    def gap_to(self, other: Interval) -> float:
        return np.linalg.norm(
            np.maximum(self.low - other.high, other.low - self.high).clip(0)
        )

    def rows_near(
        self, other: Interval, epsilon: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each interval's row indices that have a neighbour within `epsilon` in the other."""
        in_range = self._factors[0] @ other._factors[1] <= epsilon**2
        if other is self:
            in_range = np.triu(in_range, 1)
        rows = np.flatnonzero(in_range.any(axis=1))
        return self.start + rows, other.start + np.flatnonzero(
            in_range[rows].any(axis=0)
        )


def iter_candidate_rows(
    left: Interval, right: Interval, epsilon: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of small index arrays that cover each row pair within `epsilon` exactly once."""
    if left.gap_to(right) > epsilon:
        return
    if max(len(left), len(right)) <= LEAF_VECTORS:
        left_rows, right_rows = left.rows_near(right, epsilon)
        if left_rows.size:
            yield left_rows, right_rows
        return
    if left is right:
        first, second = left.halves
        interval_pairs = [(first, first), (second, second), (first, second)]
    elif len(left) >= len(right):
        interval_pairs = [(half, right) for half in left.halves]
    else:
        interval_pairs = [(left, half) for half in right.halves]
    for sub_left, sub_right in interval_pairs:
        yield from iter_candidate_rows(sub_left, sub_right, epsilon)


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along `src`-`dst` edges and return each row's smallest connected row."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def join_intervals(
    vectors: np.ndarray,
    copy_counts: np.ndarray,
    left: Interval,
    right: Interval,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's degree (weighted by `copy_counts`) and smallest connected row.

    `right` must be `left` itself or come after it. Edges are counted and merged one leaf at a time,
    so memory use is independent of the number of edges.
    """
    degrees = np.zeros(len(vectors), np.int64)
    roots = np.arange(len(vectors))
    for rows, cols in iter_candidate_rows(left, right, cosine_to_epsilon(min_cosine)):
        adjacency = (vectors[rows] @ vectors[cols].T >= min_cosine) & (
            rows[:, None] < cols
        )
        degrees[rows] += adjacency @ copy_counts[cols]
        degrees[cols] += copy_counts[rows] @ adjacency
        src, dst = np.nonzero(adjacency & (roots[rows, None] != roots[cols]))
        roots = _merge_components(roots, rows[src], cols[dst])
    return degrees, roots
