"""Connected components and shortest paths. Each iteration is materialized to truncate lineage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize

# BFS levels are compacted into one table once there are this many, to keep the query plan small.
MAX_OPEN_LEVELS = 32


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    joined = lookup_join(edges, min_neighbours, "root", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    child = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return (
        lookup_join(edges, min_neighbours, "node")
        .select(child, "smallest")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots or is both a child and a root."""
    endpoints = edges.select("node", lit(1).alias("roots")).union(
        edges.select("root", lit(0))
    )
    is_violation = (F.sum("roots") > 0) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_violation.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node of its component.

    Roots themselves get no row. Alternating large-star and small-star (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) converges in few iterations even on very long chains.
    """
    src, dst = map(col, edge_list.columns)
    edges = edge_list.where(src != dst).select(greatest(src, dst), least(src, dst))
    edges = materialize(edges.toDF("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def nearest_seeds(memberships: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each reachable `node` with its nearest `seed` (the lowest on a tie) and `hops` to it.

    `memberships` has rows of node and clique, and nodes in the same clique are one hop apart. The
    breadth-first search traverses cliques without expanding them into pairwise edges. It reads
    `memberships` on every hop, so that should be materialized. `seeds` has one column of distinct
    nodes.
    """
    frontier = materialize(
        seeds.toDF("node").selectExpr("node", "node AS seed", "0L AS hops")
    )
    previous, levels = frontier, [frontier]
    while not frontier.isEmpty():
        min_aggs = [F.min("seed").alias("seed"), F.min("hops").alias("hops")]
        cliques = (
            lookup_join(memberships, frontier, "node").groupBy("clique").agg(*min_aggs)
        )
        # Any visited neighbour of the frontier is in the current or previous level.
        visited = frontier.union(previous).select("node")
        neighbours = (
            lookup_join(memberships, cliques, "clique").groupBy("node").agg(*min_aggs)
        )
        previous = frontier
        frontier = materialize(
            neighbours.join(visited, "node", "left_anti").withColumn(
                "hops", col("hops") + 1
            )
        )
        levels.append(frontier)
        if len(levels) >= MAX_OPEN_LEVELS:
            levels = [materialize(reduce(DataFrame.union, levels))]
    return reduce(DataFrame.union, levels)
