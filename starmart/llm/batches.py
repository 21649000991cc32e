"""Array helpers for tasks that process Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks process this much text at a time, regardless of Spark's batch size.
CHUNK_BYTES = 2 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterable[pa.RecordBatch]


def chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of about `limit` bytes each. A longer value is never split."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(opens_run(sizes_to_offsets(sizes)[:-1] // limit))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)])]


def iter_chunks(
    batches: Batches, column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of `batches` in chunks holding about `limit` bytes of `column`."""
    for batch in batches:
        for row_slice in chunk_slices(batch[column], limit):
            yield batch[row_slice]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each element of a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def opens_run(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the value offsets."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at the given element offsets."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a list array's flattened values and offsets. Null lists are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    if is_nonempty.all():
        return words, offsets
    return words.filter(is_nonempty), sizes_to_offsets(is_nonempty)[offsets]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 128-bit hash of each word, as two rows of 64-bit halves."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    digests = map(
        xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    halves = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2).T
    return halves.take(encoded.indices.to_numpy(), axis=1)


def _reduce_windows(values: np.ndarray, window_size: int, combine) -> np.ndarray:
    """Reduce each sliding window in about log2(window_size) passes, combining overlapping halves."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= _ODD_MULTIPLIER
    return mixed


def rolling_hash(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `window_size` values."""
    return _reduce_windows(
        values.astype(np.uint64, copy=False), window_size, _mix_hashes
    )


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    return _reduce_windows(values, window_size, np.minimum)
