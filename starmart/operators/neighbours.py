"""Approximate cosine nearest neighbours with a guaranteed tolerance and no all-pairs comparison.

Vectors are partitioned into a tree of cells: oversized cells are split around sampled pivots until
every leaf fits in one tile. Searching its own leaf gives each vector a similarity threshold. The
tree is then traversed, pruning cells that cannot exceed that threshold by more than the tolerance.
Denser data allows more pruning. Pivots stay in DataFrames and are never collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    inline,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_n_per_group
from starmart.operators.sizing import spread_out
from starmart.operators.vector_blocks import (
    better_matches,
    into_children,
    into_promising_children,
    find_matches_in_block,
)
from starmart.sources.scratch import materialize

FAN_OUT = 128
TILE_ROWS = 2_048
# Splits are uneven, so target child cells this many times smaller than a tile.
SPLIT_MARGIN = 8

VECTOR_COLUMNS = ["id", "axes", "weights"]
_VECTOR_DDL = "id string, axes array<int>, weights array<double>"
_MATCHES_DDL = "neighbours array<string>, similarities array<double>"
_CELL_ASSIGNMENT_DDL = "cell bigint, is_leaf boolean"


def _apply_in_tiles(
    large_df: DataFrame,
    small_df: DataFrame,
    tile_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Apply `tile_fn` to each shard of a cell's `large_df` rows and all of its `small_df` rows."""
    shard_counts_df = materialize(
        large_df.groupBy("cell").agg(ceil(F.count("*") / tile_rows).alias("shards"))
    )
    hash_shard = expr("pmod(xxhash64(id), shards)")
    all_shards = expr("explode(sequence(0, shards - 1))")
    tile_keys = ["cell", "shard"]
    sharded_df, small_df = (
        spread_out(
            lookup_join(df, shard_counts_df, "cell").withColumn("shard", shard),
            *tile_keys,
        )
        for df, shard in ((large_df, hash_shard), (small_df, all_shards))
    )
    # toDF assigns new attribute IDs, which cogroup requires when both sides share lineage.
    tiles = sharded_df.groupBy(tile_keys).cogroup(
        small_df.toDF(*small_df.columns).groupBy(tile_keys)
    )
    return tiles.applyInArrow(
        lambda left, right: tile_fn(left.drop_columns(["shard", "shards"]), right),
        schema,
    )


def _sample_pivots(members_df: DataFrame, tile_rows: int) -> DataFrame:
    """Select the lowest-hash members of each oversized cell as pivots, one per `child` cell."""
    oversized_df = members_df.groupBy("cell").count().where(col("count") > tile_rows)
    candidates_df = lookup_join(members_df, oversized_df, "cell").withColumn(
        "child", xxhash64("cell", "id")
    )
    return (
        top_n_per_group(candidates_df, ["cell"], ["child"], FAN_OUT)
        .where(col("place") <= SPLIT_MARGIN * col("count") / tile_rows)
        .select("cell", "child", "axes", "weights")
    )


def _cell_upper_bounds(members_df: DataFrame) -> DataFrame:
    """Return each cell's ID as `child` and the per-axis upper bounds of its members as `reach`."""
    return (
        members_df.select(
            col("cell").alias("child"), inline(arrays_zip("axes", "weights"))
        )
        .groupBy("child", "axes")
        .agg(greatest(F.max("weights"), lit(0.0)).alias("weights"))
        .groupBy("child")
        .agg(collect_list(struct("axes", "weights")).alias("highest"))
        .selectExpr(
            "child", "struct(highest.axes AS axes, highest.weights AS weights) AS reach"
        )
    )


def _build_tree(
    vectors_df: DataFrame, tile_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the vectors with their leaf `cell`, and each level's pivots with `reach` bounds."""
    members_df = vectors_df.withColumn("cell", expr("0L"))
    leaf_dfs = []
    levels = []
    while not (
        pivots_df := materialize(_sample_pivots(members_df, tile_rows))
    ).isEmpty():
        schema = f"{_VECTOR_DDL}, {_CELL_ASSIGNMENT_DDL}"
        assigned_df = materialize(
            _apply_in_tiles(members_df, pivots_df, into_children, schema, tile_rows)
        )
        leaf_dfs.append(assigned_df.where("is_leaf").drop("is_leaf"))
        members_df = assigned_df.where("NOT is_leaf").drop("is_leaf")
        levels.append(
            materialize(pivots_df.join(_cell_upper_bounds(members_df), "child"))
        )
    return reduce(DataFrame.union, leaf_dfs, members_df), levels


def _find_candidate_cells(
    queries_df: DataFrame, levels: list[DataFrame], tile_rows: int
) -> DataFrame:
    """Pair each query with every other leaf `cell` that may contain a match above `to_beat`."""
    frontier_df = queries_df.selectExpr(
        *VECTOR_COLUMNS, "to_beat", "cell AS home", "0L AS cell"
    )
    leaf_dfs = []
    schema = f"{_VECTOR_DDL}, to_beat double, home bigint, {_CELL_ASSIGNMENT_DDL}"
    for pivots_df in levels:
        assigned_df = materialize(
            _apply_in_tiles(
                frontier_df, pivots_df, into_promising_children, schema, tile_rows
            )
        )
        leaf_dfs.append(assigned_df.where("is_leaf").drop("is_leaf"))
        frontier_df = assigned_df.where("NOT is_leaf").drop("is_leaf")
    return reduce(DataFrame.union, leaf_dfs, frontier_df).where("cell != home")


def _search(
    vectors_df: DataFrame, count: int, tolerance: float, tile_rows: int
) -> DataFrame:
    assigned_df, levels = _build_tree(vectors_df, tile_rows)
    members_df = materialize(
        spread_out(assigned_df, "cell")
        .groupBy("cell")
        .applyInArrow(
            lambda leaf: find_matches_in_block(leaf, count),
            f"{_VECTOR_DDL}, cell bigint, {_MATCHES_DDL}",
        )
    )
    kth_similarity = when(size("similarities") == count, array_min("similarities"))
    queries_df = members_df.withColumn(
        "to_beat", coalesce(kth_similarity + tolerance, lit(-math.inf))
    )
    cross_cell_matches_df = _apply_in_tiles(
        _find_candidate_cells(queries_df.where("to_beat < 1"), levels, tile_rows),
        members_df.select(*VECTOR_COLUMNS, "cell"),
        partial(better_matches, count=count),
        f"id string, {_MATCHES_DDL}",
        tile_rows,
    )
    matches_df = (
        cross_cell_matches_df.union(members_df.select(*cross_cell_matches_df.columns))
        .select("id", inline(arrays_zip("neighbours", "similarities")))
        .toDF("id", "neighbour", "similarity")
    )
    top_matches_df = top_n_per_group(
        matches_df, ["id"], [desc("similarity"), "neighbour"], count
    )
    return top_matches_df.select("id", "place", "neighbour", "similarity")


def nearest_neighbours(
    vectors_df: DataFrame, count: int, tolerance: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each vector's `count` nearest neighbours as (id, place, neighbour, similarity).

    `vectors_df` has a unique string `id` and a sparse unit vector as sorted `axes` and `weights`.
    Reported similarities are exact, and at each rank at most `tolerance` below an exact search.

    Any result needs at most count + 1 copies of a vector, so only those are searched. The remaining
    duplicates receive them as exact matches, so large duplicate groups add no comparisons.
    """
    vector_key = struct(xxhash64("axes", "weights").alias("hash"), "axes", "weights")
    keyed_df = materialize(vectors_df.select(*VECTOR_COLUMNS)).withColumn(
        "shape", vector_key
    )
    representatives_df = materialize(
        top_n_per_group(keyed_df, ["shape.hash", "shape"], ["id"], count + 1)
    )

    exact_matches_df = representatives_df.where(col("place") <= count).selectExpr(
        "shape", "place", "id AS twin"
    )
    duplicates_df = lookup_join(
        keyed_df.join(representatives_df, "id", "left_anti"), exact_matches_df, "shape"
    )
    neighbours_df = _search(
        representatives_df.select(*VECTOR_COLUMNS), count, tolerance, tile_rows
    )
    return neighbours_df.union(duplicates_df.select("id", "place", "twin", lit(1.0)))
