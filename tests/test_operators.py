import random
import statistics
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    transform,
    xxhash64,
)

from starmart.functions.text import edit_pattern, edit_pattern_indices
from starmart.operators import joins
from starmart.operators.constraints import find_invalid_primary_keys
from starmart.operators.graphs import connected_components, nearest_seeds
from starmart.operators.joins import hot_hashes, lookup_join, salted_join
from starmart.operators.keys import MAX_INLINE_MEMBERS, with_dense_ids, with_static_id
from starmart.operators.median import exact_median
from starmart.operators.neighbours import nearest_neighbours
from starmart.operators.sequences import split_into_segments, with_lag_and_lead
from tests.helpers import assert_same_rows, create_dataframe, collect_tuples


def create_skewed_df(spark):
    """Return a DataFrame where half of the rows have key 0 and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id END AS key"
    return spark.range(4000, numPartitions=3).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "full"])
def test_salted_join_matches_unsalted_join(shuffling_spark, how):
    df = create_skewed_df(shuffling_spark)
    labels = [(0, "hot"), (0, "twice"), (5, "cold"), (6, "unused"), (None, "null")]
    lookup_df = create_dataframe(
        shuffling_spark, {"key": "bigint", "label": "string"}, labels
    )
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], how, 0.5), df.join(lookup_df, "key", how)
    )


def test_hot_key_salt_counts_are_proportional_to_frequency(shuffling_spark):
    df = create_skewed_df(shuffling_spark)
    hash_by_key = dict(collect_tuples(df.select("key", xxhash64("key"))))
    assert hot_hashes(df, ["key"], 1.0) == {hash_by_key[0]: 6, hash_by_key[None]: 3}


def test_salted_full_join_is_correct_regardless_of_detected_hot_keys(
    shuffling_spark, monkeypatch
):
    df = create_skewed_df(shuffling_spark)
    lookup_df = create_dataframe(
        shuffling_spark, {"key": "bigint"}, [(0,), (5,), (6,), (6,), (None,)]
    )
    salt_counts = dict(collect_tuples(lookup_df.select(xxhash64("key"), lit(3))))
    monkeypatch.setattr(joins, "hot_hashes", lambda *_: salt_counts)
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], "full"), df.join(lookup_df, "key", "full")
    )


def test_salted_join_rejects_mismatched_key_types(shuffling_spark):
    lookup_df = shuffling_spark.range(3).selectExpr("int(id) AS key")
    with pytest.raises(TypeError, match="same types"):
        salted_join(create_skewed_df(shuffling_spark), lookup_df, ["key"], "inner")


def test_lookup_join_distributes_duplicate_rows_across_partitions(shuffling_spark):
    duplicates_df = shuffling_spark.range(30_000, numPartitions=12).selectExpr(
        "id * 0 AS key"
    )
    joined_df = lookup_join(duplicates_df, shuffling_spark.range(5).toDF("key"), "key")
    partition_sizes = [
        count
        for _, count in collect_tuples(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) <= 20_000


def test_dense_ids_are_contiguous_and_independent_of_partitioning(spark):
    def assign_ids(num_partitions):
        members_df = spark.range(40_000, numPartitions=num_partitions).selectExpr(
            "hex(id) AS name"
        )
        return sorted(
            collect_tuples(with_dense_ids(members_df, "name", "id", after=100))
        )

    assert [member_id for member_id, _ in assign_ids(1)] == list(range(101, 40_101))
    assert assign_ids(7) == assign_ids(2)


@pytest.mark.parametrize("further_members", [0, MAX_INLINE_MEMBERS])
def test_static_ids_match_for_inline_and_join_lookups(spark, further_members):
    special_chars = 'q"\\\n\N{GOTHIC LETTER AHSA}'
    members = [(9, "AF"), (2, "AF"), (2**62, special_chars), (4, ""), (5, None)]
    members += [(100 + i, f"more {i}") for i in range(further_members)]
    dimension_df = create_dataframe(spark, {"id": "bigint", "code": "string"}, members)
    expected = [("AF", 2), (special_chars, 2**62), ("", 4), ("af", None), (None, None)]
    df = create_dataframe(spark, {"code": "string"}, expected)
    assert_same_rows(with_static_id(df, dimension_df, "code", "id"), expected)


def test_finds_null_and_duplicate_primary_keys(spark):
    df = create_dataframe(spark, {"id": "bigint"}, [(1,), (2,), (2,), (None,)])
    assert dict(collect_tuples(find_invalid_primary_keys(df, "id"))) == {2: 2, None: 1}


def test_segmented_lag_and_lead_match_unsegmented_window(shuffling_spark):
    df = shuffling_spark.range(600).selectExpr(
        "if(id % 5 > 0, 50, id % 101) AS key", "id AS time", "id * id % 7 AS value"
    )
    segmented_df = split_into_segments(df, "key", "time")
    assert segmented_df.where("key = 50").select("segment").distinct().count() == 3
    window = Window.partitionBy("key").orderBy("time")
    expected_df = df.select(
        "*",
        row_number().over(window),
        lag("value").over(window),
        lead("value").over(window),
    )
    assert_same_rows(
        with_lag_and_lead(segmented_df, "key", "time", "value").drop("segment"),
        expected_df,
    )


@pytest.mark.parametrize("sortable", [0, 10_000])
def test_median_is_exact_with_and_without_range_narrowing(spark, sortable):
    rng = random.Random(1)
    groups = {
        "odd": [rng.expovariate(1) for _ in range(1001)],
        "close": [1 + rng.random() * 1e-12 for _ in range(500)],
        "far apart": [0.0, 0.0, 1e9, 1e12],
        "mostly zero": [0.0] * 50 + [3.0],
        "single": [2.5],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_dataframe(spark, {"name": "string", "amount": "double"}, rows)
    medians = dict(collect_tuples(exact_median(df, "name", "amount", sortable)))
    assert medians == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_connected_components_on_path_and_star_graphs(spark):
    path = list(range(300))
    random.Random(2).shuffle(path)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
    ]
    components_df = connected_components(
        create_dataframe(spark, {"a": "bigint", "b": "bigint"}, edges * 2)
    )
    expected = [(node, 0) for node in range(1, 300)]
    assert_same_rows(
        components_df, expected + [(node, 1000) for node in [*range(1001, 1200), 2000]]
    )


def test_nearest_seeds_breaks_ties_by_smallest_id(spark):
    chain = [(node, clique) for clique in range(6) for node in (clique, clique + 1)]
    memberships_df = create_dataframe(
        spark, {"node": "bigint", "clique": "bigint"}, [*chain, (20, 9), (21, 9)]
    )
    seeds_df = create_dataframe(spark, {"seed": "bigint"}, [(0,), (6,), (30,)])
    expected = [(node, 0, node) for node in range(4)]
    expected += [(4, 6, 2), (5, 6, 1), (6, 6, 0), (30, 30, 0)]
    assert_same_rows(nearest_seeds(memberships_df, seeds_df), expected)


def test_strings_share_edit_pattern_iff_edit_distance_is_one(spark):
    def compute_edit_distance(a, b):
        if not a or not b:
            return len(a + b)
        substitution_cost = compute_edit_distance(a[1:], b[1:]) + (a[0] != b[0])
        return min(
            substitution_cost,
            compute_edit_distance(a[1:], b) + 1,
            compute_edit_distance(a, b[1:]) + 1,
        )

    alphabet = "1:\N{GOTHIC LETTER AHSA}"
    texts = [
        "".join(letters)
        for size in range(4)
        for letters in product(alphabet, repeat=size)
    ]
    df = create_dataframe(spark, {"text": "string"}, [(text,) for text in texts])
    patterns_col = transform(
        edit_pattern_indices(df.text), lambda index: edit_pattern(df.text, index)
    )
    patterns = dict(collect_tuples(df.select("text", patterns_col)))
    for a, b in combinations(texts, 2):
        assert bool(set(patterns[a]) & set(patterns[b])) == (
            compute_edit_distance(a, b) == 1
        )


def create_sparse_vectors_df(spark, matrix):
    rows = [
        (str(i), np.flatnonzero(row).tolist(), row[row > 0].tolist())
        for i, row in enumerate(matrix)
    ]
    return spark.createDataFrame(
        rows, "id string, axes array<int>, weights array<double>"
    )


def test_nearest_neighbours_are_exact_with_zero_tolerance_and_small_tiles(spark):
    matrix = np.random.default_rng(3).random((240, 6)) ** 4
    matrix[matrix < 0.05 * matrix.max(axis=1, keepdims=True)] = 0
    matrix[:80] = matrix[0]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, -1)

    neighbours_by_id = defaultdict(dict)
    for vector_id, rank, neighbour_id, similarity in collect_tuples(
        nearest_neighbours(
            create_sparse_vectors_df(spark, matrix), 3, tolerance=0.0, tile_rows=16
        )
    ):
        assert similarity == pytest.approx(cosines[int(vector_id), int(neighbour_id)])
        assert similarity == pytest.approx(np.sort(cosines[int(vector_id)])[-rank])
        neighbours_by_id[vector_id][rank] = neighbour_id
    assert [
        len(set(neighbours.values())) for neighbours in neighbours_by_id.values()
    ] == [3] * 240


@pytest.mark.parametrize("size", [0, 1, 3])
def test_nearest_neighbours_returns_all_other_vectors_when_fewer_than_k(spark, size):
    neighbours_df = nearest_neighbours(
        create_sparse_vectors_df(spark, np.eye(size)), 5, tolerance=0.02
    )
    assert [similarity for *_, similarity in collect_tuples(neighbours_df)] == [
        0.0
    ] * size * (size - 1)
