"""Find near-duplicate vectors with an exact epsilon grid order join (no false negatives).

Vectors are sorted by their cell in a grid over the leading principal axes, then split into blocks
of bounded size. Intervals of blocks are joined recursively, one level at a time, pruning pairs
whose bounding boxes are more than epsilon apart. `grid_order` continues the recursion within each
remaining block pair and returns link counts and a spanning forest instead of every link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    count,
    exists,
    expr,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftright,
    size,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
)

from starmart.llm import batches as arrays
from starmart.llm.batches import Batches
from starmart.llm.corpus import keeping_only_result, stored
from starmart.llm.grid_order import Interval, cosine_to_epsilon, join_intervals
from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup_join
from starmart.sources.literals import literal

GRID_AXES = 16
# Number of leading vector components used to compute the principal axes. Only affects pruning.
AXIS_COMPONENTS = 256
# Each interval contains 2^4 intervals of the level below.
_LEVEL_BITS = 4
# A vector is shuffled once per block that its own block is paired with, so blocks should be large.
BLOCK_VECTORS = 1 << 15
# Caps blocks of high-dimensional vectors at about 32 MB in double precision.
BLOCK_COMPONENTS = 1 << 22


def _normalize_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values, offsets = arrays.flatten_lists(vectors)
    values = values.astype(float, copy=False)
    parent_indices = arrays.offsets_to_parent_indices(offsets)
    values = values / np.maximum.reduceat(np.abs(values), offsets[:-1])[parent_indices]
    return (
        values / np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[parent_indices],
        offsets,
    )


def _leading_components(vectors: pa.Array, num_dims: int) -> np.ndarray:
    """Return the first `num_dims` components of each L2-normalized vector, zero-padded."""
    values, offsets = _normalize_vectors(vectors)
    indices = offsets[:-1, None] + np.arange(num_dims)
    return np.where(indices < offsets[1:, None], values.take(indices, mode="clip"), 0)


def _compute_principal_axes(points: DataFrame) -> np.ndarray:
    """Return the top principal axes (PCA) of the normalized vectors as orthonormal columns."""
    num_dims = min(points.agg(F.max(size("vector"))).first()[0] or 1, AXIS_COMPONENTS)

    def compute_moments(batches: Batches) -> Batches:
        sums = np.zeros((num_dims + 1, num_dims + 1))
        for batch in batches:
            augmented = np.insert(
                _leading_components(batch["vector"], num_dims), 0, 1, axis=1
            )
            sums += augmented.T @ augmented
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": indices, "value": sums.ravel()[indices]})

    partial_sums = points.select("vector").mapInArrow(
        compute_moments, "cell long, value double"
    )
    sums = np.zeros((num_dims + 1, num_dims + 1))
    for index, value in partial_sums.groupBy("cell").sum("value").collect():
        sums.flat[index] = value
    scatter = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / max(sums[0, 0], 1)
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :GRID_AXES]


def _rank_by_grid_cell(
    points: DataFrame, axes: np.ndarray, epsilon: float
) -> DataFrame:
    """Add projected `coordinates` and a global `rank` ordered by family and grid cell."""

    def project(vectors: pa.Array) -> pa.Array:
        coordinates = (_leading_components(vectors, len(axes)) @ axes).astype(
            np.float32
        )
        return arrays.to_list_array(
            coordinates.ravel(), np.arange(len(vectors) + 1) * axes.shape[1]
        )

    sort_keys = ["family", "cell", "point"]
    sorted_points = stored(
        points.withColumn("coordinates", arrow_udf(project, "array<float>")("vector"))
        .withColumn(
            "cell", transform("coordinates", lambda coord: floor(coord / epsilon))
        )
        .select(*sort_keys, "copies", "vector", "coordinates")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"part": spark_partition_id(), "place": monotonically_increasing_id()}
        )
        .drop("cell")
    )
    # Collects only one row per shuffle partition.
    partition_stats = sorted(
        sorted_points.groupBy("part").agg(F.min("place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1].part + 1 if partition_stats else 1)
    rank = 0
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id], rank = rank - min_row_id, rank + row_count
    offset = literal(offsets, "array<long>")[col("part")]
    return sorted_points.withColumn("rank", col("place") + offset).drop("part", "place")


def _find_candidate_block_pairs(
    points: DataFrame, num_axes: int, epsilon: float
) -> DataFrame:
    """Return each family's block pairs (`one` <= `other`) with bounding boxes within `epsilon`."""

    def compute_bounding_boxes(
        df: DataFrame, box_id: Column, low_col: str, high_col: str
    ) -> DataFrame:
        return df.groupBy("family", box_id.alias("number")).agg(
            array(*(F.min(col(low_col)[axis]) for axis in range(num_axes))).alias(
                "low"
            ),
            array(*(F.max(col(high_col)[axis]) for axis in range(num_axes))).alias(
                "high"
            ),
        )

    def get_intervals(level: int, side: str) -> DataFrame:
        interval_id = shiftright("number", _LEVEL_BITS * level)
        boxes = (
            compute_bounding_boxes(blocks, interval_id, "low", "high")
            if level
            else blocks
        )
        parent = shiftright("number", _LEVEL_BITS).alias(side)
        box = struct("number", "low", "high").alias(f"{side}_box")
        return boxes.select("family", parent, box)

    def axis_distance(axis: int) -> Column:
        gaps = (
            left["low"][axis] - right["high"][axis],
            right["low"][axis] - left["high"][axis],
        )
        return greatest(*gaps, lit(0.0))

    blocks = stored(
        compute_bounding_boxes(points, col("block"), "coordinates", "coordinates")
    )
    max_block_id = blocks.agg(F.max("number")).first()[0] or 0
    left, right = col("one_box"), col("other_box")
    within_epsilon = (
        sum(axis_distance(axis) ** 2 for axis in range(num_axes)) <= epsilon**2
    )
    pairs = blocks.selectExpr("family", "0L AS one", "0L AS other").distinct()
    for level in reversed(range(-(-max_block_id.bit_length() // _LEVEL_BITS))):
        pairs = stored(
            pairs.join(get_intervals(level, "one"), ["family", "one"])
            .join(get_intervals(level, "other"), ["family", "other"])
            .where((left["number"] <= right["number"]) & within_epsilon)
            .select(
                "family", left["number"].alias("one"), right["number"].alias("other")
            )
        )
    return pairs


def _join_tile(tile: pa.Table, axes: np.ndarray, min_cosine: float) -> pa.Table:
    """Return each linked point's link count and component root within one block pair."""
    tile = tile.sort_by("rank")
    ids, copies, blocks = (
        tile[name].to_numpy() for name in ("point", "copies", "block")
    )
    vectors = _normalize_vectors(tile["vector"].combine_chunks())[0].reshape(
        len(tile), -1
    )
    coordinates = vectors[:, : len(axes)] @ axes[: vectors.shape[1]]
    split_index = np.count_nonzero(blocks == blocks[0])
    left = Interval(coordinates[:split_index])
    right = (
        Interval(coordinates[split_index:], split_index)
        if split_index < len(tile)
        else left
    )
    link_counts, roots = join_intervals(vectors, copies, left, right, min_cosine)
    return pa.table({"point": ids, "root": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _find_linked_points(
    points: DataFrame, min_cosine: float, block_vectors: int
) -> DataFrame:
    axes = _compute_principal_axes(points)
    epsilon = cosine_to_epsilon(min_cosine)
    block_expr = (
        f"rank div least({block_vectors}, {BLOCK_COMPONENTS} div size(vector) + 1)"
    )
    blocked_points = _rank_by_grid_cell(points, axes, epsilon).withColumn(
        "block", expr(block_expr)
    )
    pairs = _find_candidate_block_pairs(blocked_points, axes.shape[1], epsilon)
    tiles = stored(
        pairs.withColumn("block", expr("explode(array_distinct(array(one, other)))"))
    )
    return stored(
        blocked_points.drop("coordinates")
        .join(tiles, ["family", "block"])
        .groupBy("family", "one", "other")
        .applyInArrow(
            lambda tile: _join_tile(tile, axes, min_cosine),
            "point long, root long, links long",
        )
    )


@keeping_only_result
def near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.98, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Link rows with the same `label` and an `embedding` cosine similarity of at least `min_cosine`.

    Return one row per input row with `vec_id`, `n_links` (the number of other rows directly
    linked), `component_id` (the smallest id in its connected component) and `kept` (whether that
    id is its own). Other input columns are ignored. `block_vectors` bounds memory per task and
    does not affect the result.

    A row has no links if its id, label or vector is null, or its vector is empty, zero or has a
    null or non-finite component. Vectors of different lengths are never linked. Duplicate rows are
    linked to each other, but a shared id alone creates no link. Empty input gives empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    # Keep float32 input as is to halve the shuffle size. Cosines always use double precision.
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding") if is_float32 else col("embedding").cast("array<double>")
    is_valid = (
        col("vec_id").isNotNull()
        & forall(vector, lambda component: F.abs(component) < float("inf"))
        & exists(vector, lambda component: component != 0)
    )
    family_key = when(
        is_valid, concat(size(vector), lit(":"), col("label").cast("string"))
    )
    keyed_df = embeddings.select(
        col("vec_id").cast("long"),
        family_key.alias("family"),
        vector.alias("vector"),
        unhex(sha2(concat(family_key, col("embedding").cast("string")), 256)).alias(
            "digest"
        ),
    )
    valid_df = keyed_df.where("family IS NOT NULL")
    # Deduplicate identical vectors into one point. Materialize to keep the generated ids stable.
    points = stored(
        valid_df.groupBy("digest", "family", "vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("point", monotonically_increasing_id())
    )
    linked = _find_linked_points(points, min_cosine, block_vectors)
    roots = connected_components(linked.select("point", "root")).toDF("point", "root")
    clustered = stored(
        points.join(
            linked.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
        )
        .join(roots, "point", "left")
        .selectExpr(
            "digest",
            "first_id",
            "coalesce(root, point) AS root",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    component_ids = clustered.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = lookup_join(clustered, component_ids, "root").select(
        "digest", "n_links", "component_id"
    )
    invalid_df = keyed_df.where("family IS NULL").select("vec_id", lit(0), "vec_id")
    assigned_df = lookup_join(
        valid_df.select("vec_id", "digest"), assignments, "digest"
    ).drop("digest")
    return assigned_df.union(invalid_df).withColumn(
        "kept", expr("vec_id <=> component_id")
    )
