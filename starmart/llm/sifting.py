"""Find the positions in a corpus that have duplicate fingerprints.

There can be one fingerprint per two words, and most are unique. A row per fingerprint would cost
far more than the text itself, so each task packs its records into one binary block per hash bucket
and Spark shuffles the blocks. The same marking rule runs before and after the shuffle, like a
map-side combine, so a task emits a hot fingerprint once per buffer of records. Marked positions are
also packed into blocks, but partitioned by document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.llm.batches import Batches, to_binary_array, to_list_array, opens_run
from starmart.operators.sizing import shuffle_partitions

BUCKET_RECORDS = 1 << 19
_LOAD_BYTES = 24 << 20


@dataclass(frozen=True)
class MarkingRule:
    """A record layout and a function that splits records into marked and pending comparison."""

    layout: np.dtype
    owner: tuple[str, ...]
    settle: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

    @property
    def mark_layout(self) -> np.dtype:
        return np.dtype(
            [(name, self.layout[name]) for name in (*self.owner, "position")]
        )

    def records(self, **fields: np.ndarray) -> np.ndarray:
        records = np.empty(len(fields["hash"]), self.layout)
        for name in self.layout.names:
            records[name] = fields[name]
        return records


def _split_repeated(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(records["hash"])
    is_first = opens_run(records["hash"][order])
    is_unique = is_first & np.roll(is_first, -1)
    return records.take(order[~is_unique]), records.take(np.sort(order[is_first]))


def _split_later_occurrences(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((records["check"], records["hash"]))
    is_first = opens_run(records["hash"][order], records["check"][order])
    ids = records["doc_id"][order]
    is_later = np.empty(len(records), bool)
    is_later[order] = (
        ids
        > np.minimum.reduceat(ids, np.flatnonzero(is_first))[np.cumsum(is_first) - 1]
    )
    return records.compress(is_later), records.compress(~is_later)


_POSITION_FIELDS = [("row_key", "<i8"), ("position", "<i4")]

# Marks every position whose 64-bit hash occurs more than once.
MARK_REPEATED = MarkingRule(
    np.dtype([("hash", "<u8"), *_POSITION_FIELDS]), ("row_key",), _split_repeated
)
# Marks every position whose 128-bit fingerprint also occurs under a smaller doc_id.
MARK_LATER_OCCURRENCES = MarkingRule(
    np.dtype([("hash", "<u8"), ("check", "<u8"), ("doc_id", "<i8"), *_POSITION_FIELDS]),
    ("row_key", "doc_id"),
    _split_later_occurrences,
)


def _pack_records(
    records: np.ndarray, keys: np.ndarray, num_buckets: int, marked: bool
) -> pa.RecordBatch:
    bucket_ids = (keys % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(opens_run(bucket_ids[order]))
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int64),
            "marked": np.full(len(starts), marked),
            "records": to_binary_array(
                records.take(order), np.append(starts, len(order))
            ),
        }
    )


def _pack_marks(
    records: np.ndarray, rule: MarkingRule, num_buckets: int
) -> pa.RecordBatch:
    marks = records[list(rule.mark_layout.names)].astype(rule.mark_layout)
    return _pack_records(marks, marks["row_key"], num_buckets, marked=True)


def _iter_buffers(blocks: Iterable[bytes]) -> Iterator[bytearray]:
    """Concatenate packed records into size-bounded buffers. A typical bucket fits in one."""
    buffer = bytearray()
    for block in blocks:
        if len(buffer) >= _LOAD_BYTES:
            yield buffer
            buffer = bytearray()
        buffer += block
    yield buffer


def _group_by_bucket(batches: Batches) -> Iterator[tuple[bool, Iterator[bytearray]]]:
    """Group sorted blocks by bucket and `marked` flag, yielding each group's flag and buffers."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (_, marked), group in groupby(rows, key=lambda row: row[:2]):
        yield marked, _iter_buffers(row[2] for row in group)


def _collect_marks_by_document(batches: Batches, rule: MarkingRule) -> Batches:
    for _, buffers in _group_by_bucket(batches):
        marks = np.empty(0, rule.mark_layout)
        for buffer in buffers:
            # Only a heavily duplicated row fills multiple buffers, and its marks are duplicates.
            marks = np.concatenate(
                [np.unique(marks), np.frombuffer(buffer, rule.mark_layout)]
            )
        marks = marks.take(np.lexsort([marks[name] for name in rule.owner]))
        starts = np.flatnonzero(opens_run(*(marks[name] for name in rule.owner)))
        key_columns = {name: marks[name][starts] for name in rule.owner}
        positions = to_list_array(
            marks["position"].copy(), np.append(starts, len(marks))
        )
        yield pa.record_batch({**key_columns, "marks": positions})


def find_marked_positions(
    df: DataFrame,
    extract_records: Callable[[Batches], Iterable[np.ndarray]],
    rule: MarkingRule,
    expected_records: int,
) -> DataFrame:
    """Return the positions marked by `rule` as `marks`, for each `rule.owner` key that has any.

    `df` must have a `row_key` column. `extract_records` converts a partition into record arrays.
    `expected_records` only sets the bucket count, so that bucket size doesn't grow with the corpus.
    """
    num_buckets = expected_records // BUCKET_RECORDS + 1
    num_partitions = min(shuffle_partitions(df.sparkSession), 2 * num_buckets)
    num_buckets += -num_buckets % num_partitions

    def map_partition(batches: Batches) -> Batches:
        for buffer in _iter_buffers(
            records.tobytes() for records in extract_records(batches)
        ):
            marked, pending = rule.settle(np.frombuffer(buffer, rule.layout))
            yield _pack_marks(marked, rule, num_buckets)
            yield _pack_records(
                pending, pending["hash"] >> 8, num_buckets, marked=False
            )

    def reduce_partition(batches: Batches) -> Batches:
        for is_marked, buffers in _group_by_bucket(batches):
            pending = np.empty(0, rule.layout)
            for buffer in buffers:
                records = np.frombuffer(
                    buffer, rule.mark_layout if is_marked else rule.layout
                )
                if not is_marked:
                    records, pending = rule.settle(np.concatenate([pending, records]))
                yield _pack_marks(records, rule, num_buckets)

    # Map-side marking depends on record order, so sort to keep task retries deterministic.
    df = df.sortWithinPartitions("row_key")
    for stage in map_partition, reduce_partition:
        df = (
            df.mapInArrow(stage, "bucket long, marked boolean, records binary")
            .repartitionById(
                num_partitions, (col("bucket") % num_partitions).cast("int")
            )
            .sortWithinPartitions("bucket", "marked")
        )
    key_schema = "".join(f"{name} long, " for name in rule.owner)
    return df.mapInArrow(
        partial(_collect_marks_by_document, rule=rule), f"{key_schema}marks array<int>"
    )
