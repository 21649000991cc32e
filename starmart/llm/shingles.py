"""Build word shingle sets for a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm import batches as arrays


def _pad_short_texts(
    symbols: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Zero-pad short texts to one shingle. Also return shingle starts and their per-text offsets."""
    sizes = np.diff(offsets)
    padding = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    counts = np.maximum(sizes + padding - width + 1, 0)
    starts = arrays.concat_ranges(arrays.sizes_to_offsets(sizes + padding)[:-1], counts)
    return (
        np.insert(symbols, np.repeat(offsets[1:], padding), 0),
        starts,
        arrays.sizes_to_offsets(counts),
    )


@dataclass(frozen=True)
class ShingleSets:
    """The distinct `width`-word shingles of each ASCII-lowercased text, as sorted integers.

    A text shorter than `width` words forms a single shingle, and a text with no words has none.
    """

    members: np.ndarray
    offsets: np.ndarray

    @classmethod
    def _distinct(cls, shingles: np.ndarray, offsets: np.ndarray) -> ShingleSets:
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = arrays.opens_run(shingles, arrays.offsets_to_parent_indices(offsets))
        return cls(shingles[is_first], arrays.sizes_to_offsets(is_first)[offsets])

    @classmethod
    def hashed(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Encode shingles as 64-bit hashes that are stable across batches."""
        words, offsets = arrays.split_words(pc.ascii_lower(texts))
        symbols, starts, offsets = _pad_short_texts(
            arrays.hash_words(words)[0], offsets, width
        )
        return cls._distinct(arrays.rolling_hash(symbols, width)[starts], offsets)

    @classmethod
    def numbered(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Dictionary-encode shingles as small, collision-free IDs, valid only within this batch."""
        words, offsets = arrays.split_words(pc.ascii_lower(texts))
        word_ids = words.dictionary_encode().indices.to_numpy() + 1
        symbols, starts, offsets = _pad_short_texts(word_ids, offsets, width)
        shingle_ids = symbols[starts].astype(np.int64)
        for shift in range(1, width):
            pairs = pa.array(shingle_ids << 32 | symbols[starts + shift])
            shingle_ids = pairs.dictionary_encode().indices.to_numpy().astype(np.int64)
        return cls._distinct(shingle_ids, offsets)

    def overlaps(
        self, index: int, other_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return intersection and union sizes of one set against others. All must be non-empty."""
        members = self.members[self.offsets[index] : self.offsets[index + 1]]
        sizes = self.offsets[other_indices + 1] - self.offsets[other_indices]
        other_members = self.members[
            arrays.concat_ranges(self.offsets[other_indices], sizes)
        ]
        intersection_sizes = np.add.reduceat(
            np.isin(other_members, members), arrays.sizes_to_offsets(sizes)[:-1]
        )
        return intersection_sizes, len(members) + sizes - intersection_sizes
