import random
import signal
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starmart.llm.suffix_dedup import (
    remove_spans_from_bytes,
    remove_spans_from_text,
    with_repeated_spans,
)
from starmart.llm.suffix_sorting import COVER, SuffixSorter
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    build_edge_case_corpus,
    collect_row_counts,
    documents,
    generate_text,
)


def compute_expected_rows(rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def iter_substrings(data):
        return (data[start : start + length] for start in range(len(data) - length + 1))

    substring_counts = Counter(
        substring for _, data in encoded for substring in iter_substrings(data)
    )
    expected = Counter()
    for doc_id, data in encoded:
        duplicate_mask = np.zeros(len(data), bool)
        for start, substring in enumerate(iter_substrings(data)):
            if substring_counts[substring] > 1:
                duplicate_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        )
        expected[
            doc_id,
            tuple(boundaries),
            np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
        ] += 1
    return expected


def outcome(marked_df):
    deduped_bytes = remove_spans_from_bytes(col("text"), col("repeated_spans"))
    rows = marked_df.select("doc_id", "repeated_spans", deduped_bytes).collect()
    return Counter(
        (doc_id, sum(map(tuple, spans), ()), bytes(data))
        for doc_id, spans, data in rows
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.sampled_from([b"\0", b"a", b"ab", b"\xff"]), st.integers(1, 150))
    ),
    st.sampled_from([7, 64, 10_000]),
)
def test_buckets_form_suffix_array_despite_long_common_prefixes(runs, bucket_size):
    text = b"x" + b"".join(pattern * repeats for pattern, repeats in runs[:6])
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
            np.arange(len(text)), bucket_size
        )
    )
    assert max(map(len, buckets)) <= bucket_size
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.fixture
def within_seconds():
    previous_handler = signal.signal(
        signal.SIGALRM, lambda *_: pytest.fail("the sort doesn't end")
    )
    signal.alarm(3)
    yield
    signal.alarm(0)
    signal.signal(signal.SIGALRM, previous_handler)


@pytest.mark.parametrize("tied_pairs", [1, 2, 3])
def test_sort_terminates_with_few_tied_sample_suffixes(within_seconds, tied_pairs):
    rng = random.Random(4)
    common_prefix = rng.randbytes(COVER.period + tied_pairs - 1)
    text = (
        (common_prefix + b"z" + rng.randbytes(COVER.period))[: 2 * COVER.period]
        + common_prefix
        + b"a"
    )
    [suffix_array] = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text))
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize(
    ("length", "group_snippets"), [(200, 2000), (200, 3), (17, 2000), (1, 9)]
)
def test_matches_brute_force_on_edge_cases(shuffling_spark, length, group_snippets):
    rows = build_edge_case_corpus()
    docs_df = documents(shuffling_spark, rows)
    marked_df = with_repeated_spans(docs_df, length, group_snippets=group_snippets)
    assert outcome(marked_df) == compute_expected_rows(rows, length)
    assert collect_row_counts(
        marked_df, "doc_id", "text", *CONFLICTING_COLUMNS
    ) == collect_row_counts(docs_df)


def test_handles_length_threshold_and_self_overlapping_substrings(spark):
    text = generate_text(random.Random(2), 200).encode("ascii", "ignore").decode()
    at_threshold = text[:200]
    too_short = text[300:499]
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{too_short}>",
        f"[{too_short}]",
        "z" * 201,
        "y" * 200,
    ]
    rows = list(enumerate([*texts, text[500:600], text[600:700], text[500:700]]))
    marked_df = with_repeated_spans(documents(spark, rows, partitions=1))
    assert outcome(marked_df) == compute_expected_rows(rows, 200)
    assert set(
        collect_row_counts(marked_df.where("size(repeated_spans) > 0"), "doc_id")
    ) == {(0,), (1,), (4,)}


def test_matches_brute_force_on_short_repeating_patterns(spark):
    rng = random.Random(3)
    patterns = ["a", "b", "ab", "aab", "abbab", "x"]
    rows = []
    for doc_id in range(1500):
        char_map = {
            ord(letter): 0x4E00 + 3 * (doc_id // 2) + i
            for i, letter in enumerate("abx")
        }
        parts = (
            rng.choice(patterns) * rng.randint(1, 14) for _ in range(rng.randint(0, 5))
        )
        rows.append((doc_id, "".join(parts).translate(char_map)))
    assert outcome(
        with_repeated_spans(documents(spark, rows), 30)
    ) == compute_expected_rows(rows, 30)


def test_removes_whole_multibyte_characters_at_span_boundaries(spark):
    rows = [(1, "<ĩ0123456789é>"), (2, "[é0123456789è]"), (3, "ünique")]
    marked_df = with_repeated_spans(documents(spark, rows), length=10)
    deduped_text = remove_spans_from_text(col("text"), col("repeated_spans"))
    assert set(collect_row_counts(marked_df, "doc_id", deduped_text)) == {
        (1, "<>"),
        (2, "[]"),
        (3, "ünique"),
    }


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "")]])
def test_handles_empty_and_null_input(spark, rows):
    assert outcome(
        with_repeated_spans(documents(spark, rows))
    ) == compute_expected_rows(rows, 200)
