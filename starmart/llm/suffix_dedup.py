"""Remove long duplicate substrings, detected as adjacent entries in a suffix array.

Building a single suffix array for the corpus would shuffle every suffix. Instead, each suffix is
keyed by the minimizer (minimum n-gram hash) of its prefix, so equal prefixes get the same key.
Consecutive suffixes usually share a minimizer and are shuffled together as one *snippet*. If a
minimizer occurs only once, its suffixes are unique and skip the shuffle. The rest are sorted in
bounded-size blocks by `suffix_sorting` and compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    lit,
    sequence,
    substring,
    transform,
    xxhash64,
)

from starmart.llm import batches as arrays
from starmart.llm.batches import Batches
from starmart.llm.corpus import (
    join_by_row_key,
    keeping_only_result,
    select_keyed_texts,
    stored,
    count_text_bytes,
)
from starmart.llm.expressions import let
from starmart.llm.sifting import MARK_REPEATED, find_marked_positions
from starmart.llm.spans import between, merge_spans, span
from starmart.llm.suffix_sorting import SuffixSorter
from starmart.operators.joins import lookup_join
from starmart.operators.sizing import spread_out

BLOCK_BYTES = 1 << 20
# Number of suffixes hashed at a time, sized to fit the CPU cache.
_SLAB_SIZE = 1 << 15
_SNIPPETS_SCHEMA = (
    "row_key long, doc_id long, start long, minimizer long, snippet binary"
)


class _MinimizerRuns(NamedTuple):
    """Runs of suffixes that share a minimizer, as byte ranges in the concatenated texts."""

    owner: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    minimizer: np.ndarray

    def only(self, mask: np.ndarray) -> _MinimizerRuns:
        return _MinimizerRuns(*(column[mask] for column in self))


def _find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> _MinimizerRuns:
    """Group suffixes of at least `length` bytes into runs with the same leftmost minimal n-gram.

    An n-gram that recurs within a text therefore produces multiple runs. Periodic text could
    produce one per byte, so each minimizer is capped at two breakpoints per `length`-byte window.
    """
    breakpoints = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.uint64)]
    for slab_start in range(0, len(data) - length + 1, _SLAB_SIZE):
        hashes = arrays.rolling_hash(
            data[slab_start : slab_start + _SLAB_SIZE + length], gram
        )
        min_hashes = arrays.rolling_min(hashes, length - gram + 1)
        is_breakpoint = arrays.opens_run(min_hashes)
        is_breakpoint[1:] |= hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        is_breakpoint[0] = slab_start == 0
        positions = np.flatnonzero(is_breakpoint)
        row_indices = np.searchsorted(offsets, slab_start + positions, "right") - 1
        is_first = arrays.opens_run(
            min_hashes[positions],
            row_indices,
            (slab_start + positions - offsets[row_indices]) // length,
        )
        positions = positions[is_first | np.roll(is_first, 1)]
        breakpoints.append(slab_start + positions)
        minimizers.append(min_hashes[positions])
    breakpoints = np.concatenate(breakpoints)
    stops = offsets[1:] - length + 1
    long_enough = offsets[:-1] < stops
    boundaries = np.sort(
        np.concatenate([breakpoints, offsets[:-1][long_enough], stops[long_enough]])
    )
    begin, end = boundaries[:-1], boundaries[1:]
    row_indices = np.searchsorted(offsets, begin, "right") - 1
    minimizer = np.concatenate(minimizers)[
        np.searchsorted(breakpoints, begin, "right") - 1
    ]
    return _MinimizerRuns(row_indices, begin, end, minimizer).only(
        (begin < end) & (begin < stops[row_indices])
    )


def _emit_minimizer_records(
    batches: Batches, length: int, gram: int
) -> Iterator[np.ndarray]:
    for chunk in arrays.iter_chunks(batches):
        data, offsets = arrays.flatten_bytes(chunk["text"])
        runs = _find_minimizer_runs(data, offsets, length, gram)
        yield MARK_REPEATED.records(
            hash=runs.minimizer,
            row_key=chunk["row_key"].to_numpy()[runs.owner],
            position=runs.begin - offsets[runs.owner],
        )


def _extract_snippets(batches: Batches, length: int, gram: int) -> Batches:
    """Split snippets by `gram`-byte minimizer, keeping only marked minimizers if `marks` is present."""
    for chunk in arrays.iter_chunks(batches, "snippet", BLOCK_BYTES // 4):
        data, offsets = arrays.flatten_bytes(chunk["snippet"])
        runs = _find_minimizer_runs(data, offsets, length, gram)
        if "marks" in chunk.schema.names:
            marks, mark_offsets = arrays.flatten_lists(chunk["marks"])
            marked_runs = np.searchsorted(
                runs.end,
                marks + offsets[arrays.offsets_to_parent_indices(mark_offsets)],
                "right",
            )
            runs = runs.only(
                np.isin(runs.minimizer, runs.minimizer.take(marked_runs, mode="clip"))
            )
        sizes = runs.end - runs.begin + length - 1
        snippet_bytes = data[arrays.concat_ranges(runs.begin, sizes)]
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"].take(runs.owner),
                "doc_id": chunk["doc_id"].take(runs.owner),
                "start": chunk["start"].to_numpy()[runs.owner]
                + runs.begin
                - offsets[runs.owner],
                "minimizer": runs.minimizer.view(np.int64),
                "snippet": arrays.to_binary_array(
                    snippet_bytes, arrays.sizes_to_offsets(sizes)
                ),
            }
        )


def _split_into_bounded_groups(
    pending: DataFrame, length: int, gram: int, group_snippets: int
) -> DataFrame:
    """Split `pending` into snippets, with at most `group_snippets` distinct ones per minimizer.

    A passage shared by many documents causes skew, because the snippets at its boundaries differ.
    Oversized groups are split again with longer n-grams, which extend into the differing bytes.
    Splitting stops once `gram` reaches `length`, where the n-gram is the entire substring.
    """
    completed = []
    while True:
        extracted = pending.mapInArrow(
            partial(_extract_snippets, length=length, gram=gram), _SNIPPETS_SCHEMA
        )
        snippets = stored(extracted.withColumn("variant", xxhash64("snippet")))
        variant_counts = snippets.groupBy("minimizer").agg(
            count_distinct("variant").alias("variants")
        )
        skewed_keys = stored(
            variant_counts.where(col("variants") > group_snippets).select("minimizer")
        )
        if gram == length or skewed_keys.isEmpty():
            return reduce(DataFrame.unionByName, completed, snippets)
        completed.append(lookup_join(snippets, skewed_keys, "minimizer", "left_anti"))
        pending = lookup_join(snippets, skewed_keys, "minimizer", "left_semi")
        gram = length - (length - gram) // 6


def _iter_minimizer_blocks(batches: Batches) -> Batches:
    """Rebatch rows sorted by minimizer so that no minimizer is split across blocks."""
    carryover = []
    for chunk in arrays.iter_chunks(batches, "snippet", BLOCK_BYTES):
        block = pa.concat_batches([*carryover, chunk])
        minimizers = block["minimizer"].to_numpy()
        last_group_start = int(np.searchsorted(minimizers, minimizers[-1]))
        carryover = [block[last_group_start:]]
        if last_group_start:
            yield block[:last_group_start]
    yield from carryover


def _find_snippet_repeats(batches: Batches, length: int) -> Batches:
    """Yield the byte ranges covered by repeated substrings in each distinct snippet."""
    for block in _iter_minimizer_blocks(batches):
        data, offsets = arrays.flatten_bytes(block["snippet"])
        suffix_counts = np.diff(offsets) - length + 1
        starts = arrays.concat_ranges(offsets[:-1], suffix_counts)
        row_indices = arrays.offsets_to_parent_indices(
            arrays.sizes_to_offsets(suffix_counts)
        )
        class_ids = SuffixSorter(data).prefix_classes(starts, length)
        is_repeated = (
            np.bincount(class_ids, block["copies"].to_numpy()[row_indices])[class_ids]
            > 1
        )
        starts = starts[is_repeated]
        row_indices = row_indices[is_repeated]
        is_run_start = arrays.opens_run(row_indices, starts - np.arange(len(starts)))
        row_indices = row_indices[is_run_start]
        yield pa.record_batch(
            {
                "minimizer": block["minimizer"].take(row_indices),
                "variant": block["variant"].take(row_indices),
                "low": starts[is_run_start] - offsets[row_indices],
                "high": starts[np.roll(is_run_start, -1)]
                - offsets[row_indices]
                + length,
            }
        )


@keeping_only_result
def _find_repeated_spans(
    docs: DataFrame, length: int, column: str, group_snippets: int
) -> DataFrame:
    gram = -(-length // 3)
    texts = select_keyed_texts(docs)
    expected_records = 2 * count_text_bytes(docs) // (length - gram + 2)
    repeated_positions = find_marked_positions(
        texts,
        partial(_emit_minimizer_records, length=length, gram=gram),
        MARK_REPEATED,
        expected_records,
    )
    candidates = texts.join(stored(repeated_positions), "row_key").selectExpr(
        "row_key", "doc_id", "0L AS start", "binary(text) AS snippet", "marks"
    )
    snippets = _split_into_bounded_groups(candidates, length, gram, group_snippets)

    distinct_snippets = snippets.groupBy("minimizer", "variant", "snippet").agg(
        count("*").alias("copies")
    )
    repeats = (
        spread_out(distinct_snippets, "minimizer")
        .sortWithinPartitions("minimizer")
        .mapInArrow(
            partial(_find_snippet_repeats, length=length),
            "minimizer long, variant long, low long, high long",
        )
    )
    doc_span = span(col("start") + col("low"), col("start") + col("high"))
    return (
        lookup_join(snippets.drop("snippet"), stored(repeats), ["minimizer", "variant"])
        .groupBy("row_key", "doc_id")
        .agg(merge_spans(collect_set(doc_span)).alias(column))
    )


def with_repeated_spans(
    docs: DataFrame,
    length: int = 200,
    column: str = "repeated_spans",
    group_snippets: int = 2000,
) -> DataFrame:
    """Add the maximal byte ranges covered by `length`-byte substrings that occur at least twice.

    Texts are compared as UTF-8 bytes. Repeats within a document count, including overlapping ones,
    and every occurrence is marked, including the first. `column` is a sorted array of `start` and
    exclusive `end` offsets. It overwrites any column of that name; all other columns and all rows
    are preserved. `group_snippets` bounds the block size and does not affect the result.

    Null text is treated as empty, and text is never truncated. IDs may be null or duplicated. A
    duplicate row counts as another occurrence of its text. Empty input produces empty output.
    """
    if length < 1:
        raise ValueError("a repeated string has at least one byte")
    repeated_spans = _find_repeated_spans(docs, length, column, group_snippets)
    return join_by_row_key(docs, repeated_spans, column).withColumn(
        column, coalesce(column, array())
    )


def remove_spans_from_bytes(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of `text` outside sorted byte `spans`, which may split characters."""
    segments = between(text.cast("binary"), spans).cast("array<string>")
    return array_join(segments, "").cast("binary")


def remove_spans_from_text(text: Column, spans: Column) -> Column:
    """Remove every character of `text` that is fully or partly covered by sorted byte `spans`."""

    def find_char_boundary(data: Column, offset: Column, step: int) -> Column:
        def is_continuation_byte(position: Column) -> Column:
            return substring(data, position + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))

        candidates = sequence(offset, offset + 3 * step)
        return coalesce(
            get(F.filter(candidates, lambda pos: ~is_continuation_byte(pos)), 0), offset
        )

    def expand_to_char_boundaries(data: Column) -> Column:
        return transform(
            spans,
            lambda s: span(
                find_char_boundary(data, s["start"], -1),
                find_char_boundary(data, s["end"], 1),
            ),
        )

    return remove_spans_from_bytes(
        text, let(text.cast("binary"), expand_to_char_boundaries)
    ).cast("string")
