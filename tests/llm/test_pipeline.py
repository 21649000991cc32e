"""End-to-end tests of the corpus pipeline. The toxic text and the credential are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starmart.llm.corpus import read_corpus, stored
from tests.helpers import create_arrow_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_row_counts,
    apply_random_edits,
    generate_text,
)
from tests.llm.test_tokens import compute_expected_chunks

COLUMNS = {"lang": "string", "doc_id": "bigint", "text": "string", "n_chars": "bigint"}
COLUMNS |= dict.fromkeys([*CONFLICTING_COLUMNS, "repeats", "count", "row"], "string")


def write_input_tables(data_dir, texts, labels):
    rows = [
        (None, doc_id, text, None if text is None else len(text))
        for doc_id, text in texts
    ]
    pq.write_table(create_arrow_table(COLUMNS, rows), data_dir / "documents.parquet")
    labels = create_arrow_table({"doc_id": "bigint", "toxic": "bigint"}, labels)
    pq.write_table(labels, data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_changes_only_targeted_rows(spark, tmp_path):
    rng = random.Random(0)
    clean = [(i, generate_text(rng, 200)) for i in range(100)]
    toxic = [
        (i, f"{generate_text(rng, 50)} nitwit and dunce, nitwit")
        for i in range(100, 120)
    ]
    passage = generate_text(rng, 60)
    duplicates = [
        (200, clean[0][1]),
        (201, apply_random_edits(rng, clean[1][1], 2)),
        clean[2],
    ]
    overlapping = [
        (i, f"{generate_text(rng, 70)}{i % 10}{passage}{i % 10}") for i in (202, 203)
    ]
    edge_cases = [
        (None, "no id"),
        (None, "no id"),
        (204, None),
        (205, ""),
        (206, generate_text(rng, 50_000)),
    ]
    rows = [
        *clean,
        *toxic,
        *duplicates,
        *overlapping,
        *edge_cases,
        (207, "é password: hunter22 end"),
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, _ in clean + toxic]
    data_dir = write_input_tables(tmp_path, rows, labels)

    expected_changes = [
        (toxic, []),
        (duplicates, []),
        (
            overlapping,
            [(doc_id, text.replace(passage, "")) for doc_id, text in overlapping],
        ),
        (rows[-1:], [(207, "é [SECRET] end")]),
    ]
    docs_df = read_corpus(spark, data_dir)
    expected = Counter(rows)
    for (name, stage), (removed, added) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs_df = stored(stage(spark, docs_df, data_dir))
        expected = expected - Counter(removed) + Counter(added)
        assert docs_df.dtypes == list(COLUMNS.items()), name
        assert collect_row_counts(docs_df, "doc_id", "text") == expected, name
        assert docs_df.where("NOT n_chars <=> length(text)").isEmpty(), name
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert Counter(chunk[:5] for chunk in chunks) == compute_expected_chunks(
        expected.elements(), 4096
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (1, None)]], ids=["empty", "nulls"]
)
def test_pipeline_handles_corpus_without_text(spark, tmp_path, rows):
    chunks = corpus_pipeline.run(
        spark, write_input_tables(tmp_path, rows, [])
    ).collect()
    assert Counter(chunk[:5] for chunk in chunks) == compute_expected_chunks(rows, 4096)
