"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

See Ding et al., "Fewer truncations improve language modeling" (2024). A document is split only if
it exceeds the context window. Pieces are hash-partitioned into shards, and each shard is packed
independently, longest piece first. This adds very little padding compared with global packing.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starmart.llm import batches as arrays
from starmart.llm.batches import Batches
from starmart.llm.corpus import select_utf8_texts
from starmart.llm.tokenizing import TextEncoder
from starmart.llm.word_cache import TOKEN_DTYPE
from starmart.operators.sizing import shuffle_partitions

CONTEXT_LENGTH = 4096
DOCUMENTS_PER_SHARD = 8192


class BestFitPacker:
    """Best-fit bin packer that indexes open bins by remaining capacity in a segment tree.

    Each node stores the maximum capacity in its subtree, so a single descent finds the best fit.
    """

    def __init__(self, window: int):
        self._window, self._opened = window, 0
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = defaultdict(list)

    def _refresh(self, capacity: int) -> None:
        tree = self._most_room
        node = self._leaves + capacity
        max_capacity = capacity if self._by_room[capacity] else 0
        while node and tree[node] != max_capacity:
            tree[node] = max_capacity
            max_capacity = max(max_capacity, tree[node ^ 1])
            node = node // 2

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin and return the bin index and the piece's offset within it."""
        if self._most_room[1] >= length:
            capacity = self._tightest_room(length)
            bin_index = self._by_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity, bin_index = self._window, self._opened
            self._opened += 1
        if capacity > length:
            self._by_room[capacity - length].append(bin_index)
            self._refresh(capacity - length)
        return bin_index, self._window - capacity


def _tokenize_into_pieces(
    batches: Batches, tokenizer_json: str, window: int, end_id: int
) -> Batches:
    encoder = None
    for chunk in arrays.iter_chunks(batches):
        encoder = encoder or TextEncoder(tokenizer_json)
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // window)
        doc_indices = arrays.offsets_to_parent_indices(
            arrays.sizes_to_offsets(piece_counts)
        )
        starts = window * arrays.concat_ranges(
            np.zeros_like(piece_counts), piece_counts
        )
        lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "token_ids": arrays.to_binary_array(
                    ids, arrays.sizes_to_offsets(lengths)
                ),
            }
        )


def _pack_pieces(batches: Batches, window: int, shards: int) -> Batches:
    """Pack pieces presorted by shard and descending length. Only open bins are kept in memory."""
    current_shard, packer = None, None
    for batch in batches:
        placements = np.empty((2, len(batch)), np.int64)
        pieces = zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
        for i, (shard, length) in enumerate(pieces):
            if shard != current_shard:
                current_shard = shard
                packer = BestFitPacker(window)
            bin_index, offset = packer.place(length)
            placements[:, i] = bin_index * shards + shard, offset
        yield batch.append_column("sequence_id", placements[0]).append_column(
            "offset", placements[1]
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = CONTEXT_LENGTH,
    keep_ids: bool = True,
    shard_documents: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and pack its pieces into sequences of `window` tokens.

    Returns one row per piece with `doc_id`, its `start` and `length` within the document's
    `doc_tokens` tokens, the checksum `ids_crc32`, and its assigned `sequence_id` and `offset`. If
    `keep_ids` is true, `token_ids` is included as little-endian unsigned 32-bit integers; otherwise
    token ids are dropped before the shuffle.

    A null or empty text yields only `end_id`, and long texts are first split into full windows.
    Pieces of equal length are packed in id order. Rows with null or duplicate ids are packed
    normally, other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    shards = docs.count() // shard_documents + 1
    num_partitions = min(shards, shuffle_partitions(docs.sparkSession))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    payload_cols = ["token_ids"] * keep_ids
    key_cols = ["doc_id", "start", "ids_crc32"]
    pieces = (
        select_utf8_texts(docs)
        .mapInArrow(
            partial(
                _tokenize_into_pieces,
                tokenizer_json=tokenizer_json,
                window=window,
                end_id=end_id,
            ),
            "doc_id long, start long, length long, doc_tokens long, token_ids binary",
        )
        .withColumn("ids_crc32", crc32("token_ids"))
        .select(
            *columns, *payload_cols, pmod(xxhash64(*key_cols), shards).alias("shard")
        )
        .repartitionById(num_partitions, (col("shard") % num_partitions).cast("int"))
        .sortWithinPartitions("shard", desc("length"), *key_cols)
    )
    packed = pieces.mapInArrow(
        partial(_pack_pieces, window=window, shards=shards),
        f"{pieces.schema.toDDL()}, sequence_id long, offset long",
    )
    return packed.select(*columns, "sequence_id", "offset", *payload_cols)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Build each sequence's `token_ids`, padded to `window` unless `n_tokens` is a power of two."""
    parts = sort_array(collect_list(struct("offset", "token_ids")))["token_ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(parts, lit(b""), lambda acc, part: concat(acc, part)).alias(
            "token_ids"
        ),
    )
    padded = rpad(
        "token_ids",
        window * TOKEN_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    return sequences.withColumn(
        "token_ids", when(bit_count("n_tokens") > 1, padded).otherwise(col("token_ids"))
    )
