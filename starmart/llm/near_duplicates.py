"""Cluster near-duplicate texts using HyperMinHash LSH, verified against the full shingle sets.

Exact duplicates are collapsed first. Texts with the same band key share a bucket, and all pairs in
a bucket are covered without materializing them. Each member is first compared with the bucket's
leader, which connects large groups of near-duplicates in linear time. Members still in different
components are then compared in bounded-size tiles, which emit only edges that merge components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    least,
    max_by,
    sha2,
    struct,
    unhex,
    when,
)

from starmart.llm import batches as arrays
from starmart.llm import hyperminhash
from starmart.llm.batches import Batches
from starmart.llm.corpus import keeping_only_result, select_keyed_texts, stored
from starmart.llm.shingles import ShingleSets
from starmart.llm.sifting import MARK_REPEATED, find_marked_positions
from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup_join

# Per-row overhead added to the shingle count, so that block weight also bounds the row count.
_ROW_WEIGHT = 256
_LINKS_SCHEMA = "one long, other long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their word shingles is at least `threshold`."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    def band_keys(self, sketches: pa.Array) -> np.ndarray:
        length = hyperminhash.band_length(self.threshold)
        return hyperminhash.band_keys(hyperminhash.unpack_registers(sketches), length)

    def plausible(self, estimates: np.ndarray) -> np.ndarray:
        return estimates >= hyperminhash.estimate_lower_bound(self.threshold)

    def reached(
        self, sets: ShingleSets, row: int, other_rows: np.ndarray
    ) -> np.ndarray:
        intersection, union = sets.overlaps(row, other_rows)
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * threshold.denominator >= union * threshold.numerator


def _compute_sketches(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for chunk in arrays.iter_chunks(batches):
        sets = ShingleSets.hashed(chunk["text"], similarity.shingle_words)
        registers = hyperminhash.sketch(sets.members, sets.offsets)
        yield (
            chunk.drop_columns("text")
            .append_column("n_shingles", pa.array(np.diff(sets.offsets)))
            .append_column("sketch", hyperminhash.pack_registers(registers))
        )


def _emit_band_records(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    for chunk in arrays.iter_chunks(batches, "sketch", arrays.CHUNK_BYTES // 4):
        keys = similarity.band_keys(chunk["sketch"])
        rows, bands = np.indices(keys.shape).reshape(2, -1)
        row_keys = chunk["row_key"].to_numpy()[rows]
        yield MARK_REPEATED.records(hash=keys.ravel(), row_key=row_keys, position=bands)


def _add_bucket_keys(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Replace each row's shared band indices with the corresponding bucket keys."""
    for chunk in arrays.iter_chunks(batches, "sketch", arrays.CHUNK_BYTES // 4):
        bands, offsets = arrays.flatten_lists(chunk["marks"])
        keys = similarity.band_keys(chunk["sketch"])[
            arrays.offsets_to_parent_indices(offsets), bands
        ]
        buckets = arrays.to_list_array(keys.view(np.int64), offsets)
        yield chunk.drop_columns("marks").append_column("buckets", buckets)


def _find_candidates(
    texts: DataFrame, deduped: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return deduplicated rows that share a band with another, with their text and `buckets`."""
    num_bands = hyperminhash.BUCKETS // hyperminhash.band_length(similarity.threshold)
    emit_records = partial(_emit_band_records, similarity=similarity)
    shared_bands = find_marked_positions(
        deduped, emit_records, MARK_REPEATED, deduped.count() * num_bands
    )
    bucketed = deduped.join(shared_bands, "row_key").mapInArrow(
        partial(_add_bucket_keys, similarity=similarity),
        "row_key long, doc_id long, n_shingles long, sketch binary, buckets array<long>",
    )
    join_keys = ["row_key", "doc_id"]
    return stored(texts.join(stored(bucketed), join_keys).dropDuplicates(join_keys))


def _join_pair_columns(
    pairs: DataFrame, candidates: DataFrame, *columns: str
) -> DataFrame:
    """Join `columns` for `row_key` and, prefixed, for its `leader`, which may be a skewed key."""
    members = candidates.select("row_key", *columns)
    leaders = members.toDF("leader", *(f"leader_{name}" for name in columns))
    return lookup_join(pairs, leaders, "leader").join(members, "row_key")


def _link_to_leaders(
    followers: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def filter_by_estimate(batches: Batches) -> Batches:
        for pairs in batches:
            estimates = hyperminhash.estimate_jaccard(
                *(
                    hyperminhash.unpack_registers(pairs[name])
                    for name in ("sketch", "leader_sketch")
                ),
                *(
                    pairs[name].to_numpy()
                    for name in ("n_shingles", "leader_n_shingles")
                ),
            )
            yield pairs.select(["row_key", "leader"]).filter(
                similarity.plausible(estimates)
            )

    def verify_pairs(batches: Batches) -> Batches:
        for pairs in arrays.iter_chunks(batches, limit=arrays.CHUNK_BYTES // 8):
            texts = pa.concat_arrays([pairs["text"], pairs["leader_text"]])
            sets, count = ShingleSets.numbered(texts, similarity.shingle_words), len(
                pairs
            )
            is_match = [
                similarity.reached(sets, i, np.array([count + i])) for i in range(count)
            ]
            edges = pairs.select(["doc_id", "leader_doc_id"]).rename_columns(
                ["one", "other"]
            )
            yield edges.filter(np.concatenate(is_match))

    pairs = stored(followers.select("row_key", "leader").distinct())
    with_sketches = _join_pair_columns(pairs, candidates, "sketch", "n_shingles")
    filtered = stored(
        with_sketches.mapInArrow(filter_by_estimate, "row_key long, leader long")
    )
    return _join_pair_columns(filtered, candidates, "doc_id", "text").mapInArrow(
        verify_pairs, _LINKS_SCHEMA
    )


def _assign_tiles(followers: DataFrame, block_weight: int) -> DataFrame:
    """Assign the members of multi-component buckets to tiles (pairs of blocks).

    A bucket's largest component by weight gets the last blocks, which are never paired together.
    """
    main_weight = col("main.weight")
    total_weight = col("whole")
    fits_one_block = total_weight <= block_weight
    num_open_blocks = ceil((total_weight - main_weight) / block_weight)
    mixed_buckets = (
        followers.groupBy("bucket", "component")
        .agg(F.sum(col("n_shingles") + _ROW_WEIGHT).alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(struct("weight", "component")).alias("main"),
            F.sum("weight").alias("whole"),
        )
        .where(main_weight < total_weight)
        .select(
            "bucket",
            when(~fits_one_block, col("main.component")).alias("main"),
            num_open_blocks.alias("open"),
            when(fits_one_block, 0)
            .otherwise(ceil(main_weight / block_weight))
            .alias("closed"),
        )
    )
    return (
        lookup_join(followers, stored(mixed_buckets), "bucket")
        .withColumn(
            "block",
            expr(
                "if(component <=> main, open + pmod(row_key, closed), pmod(row_key, open))"
            ),
        )
        .withColumn(
            "met", expr("explode(sequence(0, open + if(block < open, closed, 0) - 1))")
        )
        .withColumns({"low": least("block", "met"), "high": greatest("block", "met")})
        .select("bucket", "low", "high", "block", "row_key", "component")
    )


def _merge_components(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare a tile's members and return one edge for each merge of two components."""
    ids, sizes, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "n_shingles", "block")
    )
    components = tile["component"].to_numpy().copy()
    registers = hyperminhash.unpack_registers(tile["sketch"].combine_chunks())
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    pending, sets, edges = blocks == high, None, []
    for row in np.flatnonzero(blocks == low):
        pending[row] = False
        other_rows = np.flatnonzero(pending & (components != components[row]))
        estimates = hyperminhash.estimate_jaccard(
            registers[[row]], registers[other_rows], sizes[[row]], sizes[other_rows]
        )
        other_rows = other_rows[similarity.plausible(estimates)]
        if not other_rows.size:
            continue
        sets = sets or ShingleSets.numbered(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        for other_row in other_rows[similarity.reached(sets, row, other_rows)]:
            if components[other_row] != components[row]:
                components[components == components[other_row]] = components[row]
                edges.append((ids[row], ids[other_row]))
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"])


def _with_component(df: DataFrame, components: DataFrame, column: str) -> DataFrame:
    joined = df.join(components.toDF("doc_id", column), "doc_id", "left")
    return joined.withColumn(column, coalesce(column, "doc_id"))


@keeping_only_result
def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = 1 << 18,
) -> DataFrame:
    """Cluster documents into connected components by the similarity of their shingle sets.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the component's
    smallest id) and `kept` (whether the two ids are equal). Other columns are ignored. Every match
    is verified on the full sets. A pair exactly at the threshold shares no band with probability
    below `hyperminhash.FALSE_NEGATIVE_RATE`. `block_weight` bounds the shingles per task and does
    not affect the result.

    Null or blank texts have no shingles and no matches, and long texts are never truncated. Rows
    that share an id are treated as one document with the matches of all its texts. Rows with a null
    id have no matches and no component, and are kept. Empty input produces empty output.
    """
    texts = select_keyed_texts(docs)
    sketches = stored(
        texts.withColumn("digest", unhex(sha2("text", 256))).mapInArrow(
            partial(_compute_sketches, similarity=similarity),
            "doc_id long, row_key long, digest binary, n_shingles long, sketch binary",
        )
    )
    eligible = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first_row = F.min(struct("doc_id", "row_key", "n_shingles", "sketch")).alias(
        "first"
    )
    deduped = stored(
        eligible.groupBy("digest").agg(first_row).select("digest", "first.*")
    )
    canonical_ids = deduped.select("digest", col("doc_id").alias("original"))
    exact_edges = lookup_join(
        eligible.select("digest", "doc_id"), canonical_ids, "digest"
    ).drop("digest")

    candidates = _find_candidates(texts, deduped.drop("digest"), similarity)
    members = candidates.selectExpr(
        "row_key", "doc_id", "n_shingles", "explode(buckets) AS bucket"
    )
    leaders = members.groupBy("bucket").agg(F.min("row_key").alias("leader"))
    followers = stored(
        lookup_join(members, leaders, "bucket").where("row_key != leader")
    )
    leader_components = connected_components(
        _link_to_leaders(followers, candidates, similarity)
    )

    # Materialize before use: a recomputed tile may emit different edges for the same merges.
    tile_edges = stored(
        _assign_tiles(
            stored(_with_component(followers, leader_components, "component")),
            block_weight,
        )
        .join(candidates.drop("buckets"), "row_key")
        .groupBy("bucket", "low", "high")
        .applyInArrow(lambda tile: _merge_components(tile, similarity), _LINKS_SCHEMA)
    )
    components = connected_components(
        leader_components.union(tile_edges).union(exact_edges)
    )
    clusters = _with_component(
        sketches.select("doc_id", "n_shingles"), components, "component_id"
    )
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by `near_duplicate_classes` unchanged, with one row per non-null id."""
    clusters = near_duplicate_classes(docs, similarity).where("doc_id IS NOT NULL")
    flagged_ids = (
        clusters.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    flagged_ids = stored(flagged_ids.drop("count"))
    unique_docs = docs.join(flagged_ids, "doc_id", "left_anti").select(docs["*"])
    duplicate_ids = flagged_ids.where("kept")
    if duplicate_ids.isEmpty():
        return unique_docs
    longest_row = max_by(struct("*"), struct(F.length("text"), "text")).alias("row")
    deduped = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(longest_row)
    )
    return unique_docs.unionByName(deduped.select("row.*"))
