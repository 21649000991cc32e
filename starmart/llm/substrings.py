"""Remove word sequences that occur in an earlier document, using difference-cover anchors.

An anchor is a short word n-gram that starts at a position in the cover. When two documents share a
window, some shift smaller than the period maps both start positions into the cover, so the window
contains an anchor hashed in both documents. Only repeated anchors are expanded left and right into
the full windows that contain them, which are then compared by 128-bit fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm import batches as arrays
from starmart.llm.batches import Batches
from starmart.llm.corpus import (
    join_by_row_key,
    select_keyed_texts,
    stored,
    count_text_bytes,
)
from starmart.llm.covers import DifferenceCover
from starmart.llm.sifting import (
    MARK_LATER_OCCURRENCES,
    MARK_REPEATED,
    find_marked_positions,
)

# Only used to size the shuffle buckets.
TYPICAL_WORD_BYTES = 6


def _emit_anchor_records(
    batches: Batches, cover: DifferenceCover, window: int
) -> Iterator[np.ndarray]:
    width = window - cover.period + 1
    for chunk in arrays.iter_chunks(batches):
        words, offsets = arrays.split_words(chunk["text"])
        sizes = np.diff(offsets)
        counts = np.where(sizes >= window, sizes - width + 1, 0)
        positions = arrays.concat_ranges(np.zeros_like(counts), counts)
        is_anchor = cover.holds(positions)
        row_indices = arrays.offsets_to_parent_indices(arrays.sizes_to_offsets(counts))[
            is_anchor
        ]
        positions = positions[is_anchor]
        hashes = arrays.rolling_hash(arrays.hash_words(words)[0], width)
        yield MARK_REPEATED.records(
            hash=hashes[offsets[row_indices] + positions],
            row_key=chunk["row_key"].to_numpy()[row_indices],
            position=positions,
        )


def _expand_anchors(
    batches: Batches, cover: DifferenceCover, window: int
) -> Iterator[np.ndarray]:
    """Yield fingerprint records for every window that contains an anchor in `marks`."""
    for chunk in arrays.iter_chunks(batches):
        words, offsets = arrays.split_words(chunk["text"])
        anchors, mark_offsets = arrays.flatten_lists(chunk["marks"])
        row_indices = arrays.offsets_to_parent_indices(mark_offsets)
        min_start = offsets[row_indices]
        max_start = offsets[row_indices + 1] - window
        is_candidate = np.zeros(len(words), bool)
        for shift in range(cover.period):
            starts = min_start + anchors - shift
            is_candidate[starts[(starts >= min_start) & (starts <= max_start)]] = True
        starts = np.flatnonzero(is_candidate)
        row_indices = arrays.offsets_to_parent_indices(offsets)[starts]
        high, low = (
            arrays.rolling_hash(half, window) for half in arrays.hash_words(words)
        )
        yield MARK_LATER_OCCURRENCES.records(
            hash=high[starts],
            check=low[starts],
            doc_id=chunk["doc_id"].to_numpy()[row_indices],
            row_key=chunk["row_key"].to_numpy()[row_indices],
            position=starts - offsets[row_indices],
        )


def _remove_marked_windows(batches: Batches, window: int) -> Batches:
    for chunk in arrays.iter_chunks(batches):
        words, offsets = arrays.split_words(chunk["text"])
        positions, mark_offsets = arrays.flatten_lists(chunk["marks"])
        is_unmarked = np.ones(len(words) + window - 1, bool)
        is_unmarked[
            offsets[arrays.offsets_to_parent_indices(mark_offsets)]
            + positions
            + window
            - 1
        ] = False
        keep_mask = arrays.rolling_min(is_unmarked, window)
        kept_offsets = arrays.sizes_to_offsets(keep_mask)[offsets]
        kept_words = arrays.to_list_array(
            words.filter(keep_mask).cast(pa.string()), kept_offsets
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - kept_offsets),
                "kept_text": pc.binary_join(kept_words, " "),
            }
        )


def remove_duplicate_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove each `window`-word sequence that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, not the deduplicated text. Returns one row per input row with `doc_id`,
    `n_words`, `n_removed` and `kept_text` (the remaining words joined by spaces). Other columns
    are ignored.

    Null text has no words, and texts are never truncated. Rows with the same ID are not
    deduplicated against each other. Rows with a null ID have no ordering, so they keep all their
    words and cause no removals elsewhere. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    # Anchors at least half a window long rarely repeat by chance.
    cover = DifferenceCover.within((window + 1) // 2)
    texts_df = select_keyed_texts(docs)
    valid_df = texts_df.where("doc_id IS NOT NULL")
    estimated_words = count_text_bytes(valid_df) // TYPICAL_WORD_BYTES

    emit_anchors = partial(_emit_anchor_records, cover=cover, window=window)
    anchors_df = stored(
        find_marked_positions(
            valid_df,
            emit_anchors,
            MARK_REPEATED,
            estimated_words * cover.size // cover.period,
        )
    )
    emit_windows = partial(_expand_anchors, cover=cover, window=window)
    duplicates_df = stored(
        find_marked_positions(
            valid_df.join(anchors_df, "row_key"),
            emit_windows,
            MARK_LATER_OCCURRENCES,
            estimated_words,
        )
    )
    return join_by_row_key(texts_df.drop("row_key"), duplicates_df, "marks").mapInArrow(
        partial(_remove_marked_windows, window=window),
        "doc_id long, n_words long, n_removed long, kept_text string",
    )
