"""k-means initialized from existing cluster assignments, which Spark's KMeans does not support.

This warm start guarantees a clustering cost no higher than that of the initial assignments. Points
are sparse: `point` is an array of (axis, value), sorted by axis.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, posexplode


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to `point`, breaking ties by lowest index."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids.tolist()):
        coordinates = ", ".join(f"{value!r}D" for value in centroid)
        squared_norm = sum(value * value for value in centroid)
        # Squared distance minus the point's squared norm, which is the same for every centroid.
        distance = (
            f"aggregate(point, {squared_norm!r}D,"
            f" (rest, entry) -> rest - 2 * entry.value * array({coordinates})[entry.axis])"
        )
        candidates.append(f"struct({distance} AS distance, {cluster_id}L AS number)")
    return expr(f"array_min(array({', '.join(candidates)})).number")


def _compute_cluster_stats(
    points_df: DataFrame, label: Column, old_label: Column, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return per-cluster coordinate sums and sizes, and the number of reassigned points."""
    is_first_entry = col("position") == 0
    axis_stats = (
        points_df.select("point", label.alias("label"), old_label.alias("old_label"))
        .select("label", "old_label", posexplode("point").alias("position", "entry"))
        .groupBy("label", "entry.axis")
        .agg(
            F.sum("entry.value"),
            count_if(is_first_entry),
            count_if(is_first_entry & (col("label") != col("old_label"))),
        )
        .collect()
    )
    sums = np.zeros(shape)
    sizes = np.zeros(shape[0])
    num_reassigned = 0
    for cluster_id, axis, axis_sum, num_points, num_changed in axis_stats:
        sums[cluster_id, axis] = axis_sum
        sizes[cluster_id] += num_points
        num_reassigned += num_changed
    return sums, sizes, num_reassigned


def _compute_centroids(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the mean of each cluster.

    An empty cluster is reseeded midway between two large ones to capture their boundary points.
    """
    centroids = sums / np.maximum(sizes, 1)[:, None]
    ids_by_size = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]
    for i, empty_id in enumerate(np.flatnonzero(sizes == 0)):
        centroids[empty_id] = centroids[ids_by_size.take([i, i + 1], mode="wrap")].mean(
            axis=0
        )
    return centroids


def refine_clusters(
    points_df: DataFrame,
    initial_label: Column,
    k: int,
    num_axes: int,
    tolerance: float = 0.005,
) -> Column:
    """Run Lloyd's algorithm from `initial_label` and return the final cluster label expression.

    Converges when the fraction of points nearer to another centroid than to their own is at most
    `tolerance`. Each iteration scans the input once and collects k * num_axes sums, so `points_df`
    should be materialized.
    """
    shape = (k, num_axes)
    sums, sizes, _ = _compute_cluster_stats(
        points_df, initial_label, initial_label, shape
    )
    if not sizes.any():
        return initial_label
    label = initial_label
    while True:
        new_label = _nearest_centroid(_compute_centroids(sums, sizes))
        sums, sizes, num_reassigned = _compute_cluster_stats(
            points_df, new_label, label, shape
        )
        if num_reassigned <= tolerance * sizes.sum():
            return label
        label = new_label
