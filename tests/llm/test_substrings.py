import random
from collections import Counter

import numpy as np
import pytest

from starmart.llm.covers import RESIDUES, DifferenceCover
from starmart.llm.substrings import remove_duplicate_passages
from tests.llm.corpora import (
    build_edge_case_corpus,
    collect_row_counts,
    documents,
    generate_text,
    split_words,
)


def compute_expected_rows(rows, window):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[shift:] for shift in range(window))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in (
            enumerate_ngrams(split_words(text)) if doc_id is not None else ()
        ):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    expected = Counter()
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate_ngrams(words):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), deduped_text] += 1
    return expected


@pytest.mark.parametrize("period", RESIDUES)
def test_shifts_align_any_two_positions_on_difference_cover(period):
    cover = DifferenceCover(period)
    residues = np.arange(period)
    assert cover.holds(residues[:, None] + cover.shifts()).all()
    assert cover.holds(residues[None, :] + cover.shifts()).all()


@pytest.mark.parametrize("window", [1, 5, 13, 50])
def test_matches_brute_force_on_edge_cases(shuffling_spark, window):
    rows = build_edge_case_corpus()
    deduped_df = remove_duplicate_passages(documents(shuffling_spark, rows), window)
    assert collect_row_counts(deduped_df) == compute_expected_rows(rows, window)


def test_removes_full_window_at_every_alignment_and_keeps_shorter_matches(spark):
    rng = random.Random(1)
    rows = []
    duplicate_lengths = {}
    for length in (12, 13):
        for shifts in np.ndindex(7, 7):
            shared_text = generate_text(rng, length)
            for shift in shifts:
                rows.append((len(rows), f"{f'pad{len(rows)} ' * shift}{shared_text}"))
            duplicate_lengths[len(rows) - 1] = length
    removed_counts = dict(
        collect_row_counts(
            remove_duplicate_passages(documents(spark, rows)), "doc_id", "n_removed"
        ).keys()
    )
    assert removed_counts == {
        doc_id: 13 * (duplicate_lengths.get(doc_id) == 13) for doc_id, _ in rows
    }


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "")]])
def test_handles_empty_and_null_input(spark, rows):
    assert collect_row_counts(
        remove_duplicate_passages(documents(spark, rows))
    ) == compute_expected_rows(rows, 13)
