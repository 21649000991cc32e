"""Matrix operations on small blocks of sparse unit vectors, for nearest neighbour search tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Jitter far below any tolerance, but large enough to distribute vectors across tied pivots.
_TIE_BREAK = 1e-13


class Matrix(NamedTuple):
    """Dense matrix with one row per vector and one column per axis in use, sorted by axis."""

    axes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table) -> Matrix:
        axes = np.unique(pc.list_flatten(vectors["axes"]).to_numpy())
        return cls(axes, _to_dense_matrix(vectors, axes))


def _to_dense_matrix(
    vectors: pa.Table | pa.RecordBatch, axes: np.ndarray
) -> np.ndarray:
    row_idx = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors["axes"]).to_numpy()
    )
    flat_axes = pc.list_flatten(vectors["axes"]).to_numpy()
    flat_weights = pc.list_flatten(vectors["weights"]).to_numpy()
    in_axes = np.isin(flat_axes, axes)
    matrix = np.zeros((len(vectors), len(axes)))
    matrix[row_idx[in_axes], np.searchsorted(axes, flat_axes[in_axes])] = flat_weights[
        in_axes
    ]
    return matrix


def _assign_cells(vectors: pa.Table, cells: pa.ChunkedArray, is_leaf: bool) -> pa.Table:
    vectors = vectors.drop_columns("cell").append_column("cell", cells)
    return vectors.append_column("is_leaf", pa.repeat(is_leaf, len(vectors)))


def into_children(vectors: pa.Table, pivots: pa.Table) -> pa.Table:
    """Assign each vector to its most similar pivot's `child`. A cell with no pivots is a leaf."""
    if not len(pivots):
        return _assign_cells(vectors, vectors["cell"], is_leaf=True)
    pivot_matrix = Matrix.of(pivots)
    similarity = _to_dense_matrix(vectors, pivot_matrix.axes) @ pivot_matrix.rows.T
    similarity += _TIE_BREAK * np.random.default_rng(0).random(similarity.shape)
    return _assign_cells(
        vectors, pivots["child"].take(similarity.argmax(axis=1)), is_leaf=False
    )


def into_promising_children(vectors: pa.Table, pivots: pa.Table) -> pa.Table:
    """Replicate each vector to every `child` that may contain a match above its `to_beat`.

    Children are pruned by two upper bounds on cosine similarity. A child lies beyond the hyperplane
    midway between its pivot and the vector's nearest pivot; at distance d from that hyperplane,
    similarity is at most sqrt(1 - d * d). A child also lies within the bounding box given by its
    `reach`; at distance d from that box, similarity is at most 1 - d * d / 2.
    """
    if not len(pivots):
        return _assign_cells(vectors, vectors["cell"], is_leaf=True)
    query_matrix = Matrix.of(vectors)
    pivot_matrix = Matrix.of(pivots)
    thresholds = vectors["to_beat"].to_numpy()
    similarity = query_matrix.rows @ _to_dense_matrix(pivots, query_matrix.axes).T
    margin = similarity.max(axis=1, keepdims=True) - similarity
    pivot_distances = np.sqrt(
        np.maximum(2 - 2 * pivot_matrix.rows @ pivot_matrix.rows.T, 1e-12)
    )
    separation = pivot_distances[similarity.argmax(axis=1)]
    row_idx, child_idx = np.nonzero(
        np.sqrt(1 - np.clip(margin / separation, 0, 1) ** 2) > thresholds[:, None]
    )
    upper_bounds = _to_dense_matrix(
        pa.Table.from_struct_array(pivots["reach"]), query_matrix.axes
    )
    excess = np.maximum(query_matrix.rows[row_idx] - upper_bounds[child_idx], 0)
    is_candidate = 1 - (excess**2).sum(axis=1) / 2 > thresholds[row_idx]
    return _assign_cells(
        vectors.take(row_idx[is_candidate]),
        pivots["child"].take(child_idx[is_candidate]),
        is_leaf=False,
    )


def _with_top_matches(
    queries: pa.Table, candidates: pa.Table, similarity: np.ndarray, count: int
) -> pa.Table:
    top_idx = np.argpartition(-similarity, max(count - 1, 0), axis=1)[:, :count]
    offsets = pa.array(np.arange(len(queries) + 1) * count, pa.int32())
    neighbour_ids = candidates["id"].combine_chunks().take(top_idx.ravel())
    scores = pa.array(np.take_along_axis(similarity, top_idx, axis=1).ravel())
    queries = queries.append_column(
        "neighbours", pa.ListArray.from_arrays(offsets, neighbour_ids)
    )
    return queries.append_column(
        "similarities", pa.ListArray.from_arrays(offsets, scores)
    )


def find_matches_in_block(block: pa.Table, count: int) -> pa.Table:
    """Add each vector's top `neighbours` and `similarities` within the block, excluding itself."""
    matrix = Matrix.of(block).rows
    similarity = matrix @ matrix.T
    np.fill_diagonal(similarity, -np.inf)
    return _with_top_matches(block, block, similarity, min(count, len(block) - 1))


def better_matches(visitors: pa.Table, block: pa.Table, count: int) -> pa.Table:
    """Return `id`, `neighbours` and `similarities` for queries with a match above `to_beat`."""
    block_matrix = Matrix.of(block)
    similarity = _to_dense_matrix(visitors, block_matrix.axes) @ block_matrix.rows.T
    is_improved = (
        similarity.max(axis=1, initial=-np.inf) > visitors["to_beat"].to_numpy()
    )
    improved_queries = visitors.select(["id"]).filter(is_improved)
    return _with_top_matches(
        improved_queries, block, similarity[is_improved], min(count, len(block))
    )
