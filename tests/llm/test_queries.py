"""Validate queries on the sample tables against reference SQL, brute force or held-out labels."""

from collections import Counter
from hashlib import sha256

import pytest

from starmart.expected_sql import read_expected_sql
from starmart.llm import queries
from starmart.llm.corpus import read_corpus
from tests.helpers import assert_same_rows, run_duckdb_query, read_table_rows
from tests.llm import test_quality_rules, test_scans, test_suffix_dedup, test_tokens
from tests.llm.corpora import collect_row_counts


def digest(data):
    return sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return [row[:2] for row in read_table_rows(sample_dir, "documents")]


@pytest.mark.parametrize(
    "query", [queries.embedding_dedup, queries.substring_dedup, queries.minhash_dedup]
)
def test_matches_reference_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    expected = run_duckdb_query(sample_dir, read_expected_sql(query))
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_suffix_array_dedup(spark, sample_dir, texts):
    expected = []
    for doc_id, span_bounds, retained_bytes in test_suffix_dedup.compute_expected_rows(
        texts, 200
    ):
        n_removed = int(sum(span_bounds[1::2]) - sum(span_bounds[::2]))
        expected.append(
            (
                doc_id,
                len(retained_bytes) + n_removed,
                n_removed,
                len(span_bounds) // 2,
                digest(retained_bytes),
            )
        )
    assert_same_rows(queries.suffix_array_dedup(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("query", "kinds", "by_start"),
    [
        (queries.personal_data_scan, test_scans.PII_RULES, False),
        (queries.secret_scan, test_scans.SECRET_RULES, True),
    ],
)
def test_span_reports(spark, sample_dir, texts, query, kinds, by_start):
    expected = []
    for row in texts:
        spans = sorted(
            test_scans.compute_expected_spans([row], kinds),
            key=lambda span: by_start * span[2],
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for _, kind, start, end in spans
        )
        counts = Counter(kind for _, kind, *_ in spans)
        expected.append(
            (
                row[0],
                *(counts[kind] for kind in kinds),
                digest(serialized_spans.encode()),
            )
        )
    assert_same_rows(query(spark, sample_dir).drop("spans"), expected)


def test_quality_verdicts(spark, sample_dir, texts):
    result_df = queries.quality_verdicts(spark, sample_dir)
    expected = []
    for doc_id, text in texts:
        n_words, *other_metrics, n_repeated = (
            test_quality_rules.compute_expected_metrics(text)
        )
        expected.append(
            (
                doc_id,
                n_words,
                *other_metrics,
                n_repeated,
                n_words < 10 or 100 * n_repeated > 20 * n_words,
            )
        )
    assert_same_rows(result_df.drop("kept", "failures"), expected)
    labeled_df = result_df.join(read_corpus(spark, sample_dir, "labels"), "doc_id")
    confusion_matrix = collect_row_counts(
        labeled_df.where("NOT base_failed"), "quality", "kept"
    )
    assert (
        confusion_matrix[1, True] + confusion_matrix[0, False]
        >= 0.99 * confusion_matrix.total()
    )


def test_sentence_piece_round_trip(spark, sample_dir, texts):
    reference_tokenizer = test_tokens.piece_models()[1]
    expected = [
        (
            doc_id,
            len(ids),
            digest(test_tokens.packed(ids)),
            digest(reference_tokenizer.decode(ids).encode()),
        )
        for doc_id, ids in (
            (doc_id, reference_tokenizer.encode(text)) for doc_id, text in texts
        )
    ]
    assert_same_rows(queries.sentence_piece_round_trip(spark, sample_dir), expected)


def test_sequence_packing(spark, sample_dir, texts):
    chunks = queries.sequence_packing(spark, sample_dir).collect()
    assert Counter(
        chunk[:5] for chunk in chunks
    ) == test_tokens.compute_expected_chunks(texts, 4096)
    sequence_ids = {chunk.sequence_id for chunk in chunks}
    assert sum(chunk.length for chunk in chunks) >= 0.99 * 4096 * len(sequence_ids)


def test_toxicity_scores_on_held_out_labels(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir).where("held_out")
    labeled_df = scores_df.join(read_corpus(spark, large_dir, "labels"), "doc_id")
    confusion_matrix = collect_row_counts(labeled_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.005 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )
