from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starmart.llm.embedding_dedup import near_duplicate_vectors
from starmart.llm.grid_order import (
    Interval,
    iter_candidate_rows,
    cosine_to_epsilon,
    join_intervals,
)
from tests.llm.corpora import collect_row_counts, find_connected_components

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def build_edge_case_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(5, 24))
    vectors = [centroids[i % 5] + rng.normal(size=24) * 0.13 for i in range(150)]
    vectors += [*rng.normal(size=(200, 3)), *[vectors[0]] * 20, 1e30 * vectors[1]]
    rows = [(900 - i, list(vector), i % 2) for i, vector in enumerate(vectors)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows += [(1000 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    duplicate = rows[0][1]
    return [
        *rows,
        rows[7],
        (899, [1.0], 1),
        (None, duplicate, 0),
        (1, duplicate, None),
        (2, duplicate, None),
    ]


def compute_expected_rows(rows):
    unit_vectors = {}
    for i, (vec_id, vector, label) in enumerate(rows):
        vector = np.array(vector or [0], float)
        if None not in (vec_id, label) and np.isfinite(vector).all() and vector.any():
            unit_vectors[vec_id, i] = (label, len(vector)), vector / np.linalg.norm(
                vector
            )
    edges = [
        (a, b)
        for (a, (group_a, vector_a)), (b, (group_b, vector_b)) in combinations(
            unit_vectors.items(), 2
        )
        if group_a == group_b and vector_a @ vector_b >= 0.98
    ]
    degrees = Counter(node for edge in edges for node in edge)
    roots = find_connected_components(unit_vectors, edges)
    nodes = [(row[0], i) for i, row in enumerate(rows)]
    expected = [(node[0], degrees[node], roots.get(node, node)[0]) for node in nodes]
    return Counter((*row, row[0] == row[2]) for row in expected)


@pytest.mark.parametrize(
    ("rows", "block_vectors"),
    [
        (build_edge_case_vectors(), 2048),
        (build_edge_case_vectors(), 7),
        ([], 7),
        ([(1, None, 1)], 7),
    ],
    ids=["large blocks", "small blocks", "empty", "unusable"],
)
def test_matches_brute_force(shuffling_spark, rows, block_vectors):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    conflicting_columns = {
        name: lit("caller's") for name in ("vector", "family", "digest", "kept")
    }
    embeddings_df = shuffling_spark.createDataFrame(table).withColumns(
        conflicting_columns
    )
    assert collect_row_counts(
        near_duplicate_vectors(embeddings_df, 0.98, block_vectors)
    ) == compute_expected_rows(rows)


def test_float32_vectors_are_compared_in_double_precision(shuffling_spark):
    angles = np.arccos(0.98) + np.linspace(-2e-7, 2e-7, 41)
    vectors = (
        np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32).tolist()
    )
    rows = [(i, vector, 0) for i, vector in enumerate([[1.0, 0.0], *vectors])]
    schema = "vec_id long, embedding array<float>, label int"
    result_df = near_duplicate_vectors(shuffling_spark.createDataFrame(rows, schema))
    assert collect_row_counts(result_df) == compute_expected_rows(rows)
    assert 0 < result_df.where("vec_id = 0").first().n_links < len(vectors)


def test_prunes_intervals_with_distant_bounding_boxes():
    interval = Interval(np.zeros((10, 2)))
    distant_interval = Interval(np.full((10, 2), 0.15), 10)
    assert list(iter_candidate_rows(interval, interval, cosine_to_epsilon(0.98)))
    assert not list(
        iter_candidate_rows(interval, distant_interval, cosine_to_epsilon(0.98))
    )


@pytest.mark.parametrize(
    "border", [700, 2500], ids=["two intervals", "one with itself"]
)
def test_recursive_join_finds_all_pairs_in_long_intervals(border):
    rng = np.random.default_rng(1)
    angles = rng.integers(0, 6, 2500) + rng.uniform(0, 0.6, 2500)
    angles = np.concatenate([np.sort(angles[:border]), np.sort(angles[border:])])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    duplicate_counts = rng.integers(1, 9, 2500)
    is_similar = np.triu(vectors @ vectors.T >= 0.98, 1)
    left = right = Interval(vectors[:border])
    if border < len(vectors):
        right = Interval(vectors[border:], border)
        is_similar[:border, :border] = is_similar[border:, border:] = False

    comparison_counts = np.zeros(is_similar.shape, int)
    for left_rows, right_rows in iter_candidate_rows(
        left, right, cosine_to_epsilon(0.98)
    ):
        comparison_counts[np.ix_(left_rows, right_rows)] += 1
    assert (comparison_counts[is_similar] == 1).all()

    degrees, roots = join_intervals(vectors, duplicate_counts, left, right, 0.98)
    assert (degrees == (is_similar | is_similar.T) @ duplicate_counts).all()
    expected_roots = find_connected_components(
        range(len(vectors)), np.argwhere(is_similar).tolist()
    )
    assert dict(enumerate(roots)) == expected_roots
