from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starmart.llm import hyperminhash
from starmart.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from tests.llm.corpora import (
    build_edge_case_corpus,
    collect_row_counts,
    documents,
    find_connected_components,
    split_words,
)


def extract_shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def compute_expected_rows(rows, width):
    doc_shingles = [(doc_id, extract_shingles(text, width)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(candidates, 2)
        if 100 * len(shingles_a & shingles_b) >= 80 * len(shingles_a | shingles_b)
    ]
    roots = find_connected_components({doc_id for doc_id, _ in rows}, edges)
    return Counter(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in doc_shingles
    )


def sketch_pairs(n_pairs, n_shared, n_unique):
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_unique), np.uint64
    )
    offsets = np.arange(n_pairs + 1) * (n_shared + n_unique)
    sides = hashes[:, : n_shared + n_unique], hashes[:, n_unique:]
    return [hyperminhash.sketch(side.ravel(), offsets) for side in sides]


@pytest.mark.parametrize(
    ("width", "block_weight"), [(2, 1 << 18), (5, 1 << 18), (2, 1000)]
)
def test_matches_brute_force_on_edge_cases(shuffling_spark, width, block_weight):
    rows = build_edge_case_corpus()
    docs_df = documents(shuffling_spark, rows)
    result_df = near_duplicate_classes(docs_df, SimilarityConfig(width), block_weight)
    assert collect_row_counts(result_df) == compute_expected_rows(rows, width)


def test_pairs_match_at_threshold_but_not_below(spark):
    rows = []
    for pair_id, sizes in enumerate([(4, 5), (80, 100), (79, 100), (799, 1000)] * 25):
        for size in sizes:
            rows.append(
                (len(rows), " ".join(f"w{pair_id}x{i}" for i in range(size + 1)))
            )
    result_df = near_duplicate_classes(documents(spark, rows), SimilarityConfig(2))
    assert collect_row_counts(result_df) == compute_expected_rows(rows, 2)
    assert result_df.where("NOT kept").count() == 50


@pytest.mark.parametrize("own", [1, 20, 300])
def test_sketches_are_unbiased_and_share_a_band_at_threshold(own):
    left, right = sketch_pairs(1000, 8 * own, own)
    sizes = np.full(1000, 9 * own)
    estimates = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates.min() >= hyperminhash.estimate_lower_bound(0.8)
    keys = [
        hyperminhash.band_keys(side, hyperminhash.band_length(0.8))
        for side in (left, right)
    ]
    assert (keys[0] == keys[1]).any(axis=1).all()


def test_expected_collisions_match_observed_for_disjoint_sets():
    left, right = sketch_pairs(8000, 0, 600)
    observed = ((left == right) & (left > 0)).sum(axis=1).mean()
    expected = hyperminhash.expected_collisions(np.array([600]), np.array([600]))[0]
    assert observed == pytest.approx(expected, rel=0.2)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, None), (None, "")]])
def test_handles_corpus_without_text(spark, rows):
    assert collect_row_counts(
        near_duplicate_classes(documents(spark, rows))
    ) == compute_expected_rows(rows, 5)
