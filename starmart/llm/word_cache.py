"""Encode texts word by word, so that each distinct word is tokenized only once per task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.batches import flatten_bytes

# Token IDs are packed into binary columns using this dtype.
TOKEN_DTYPE = np.dtype("<u4")
CACHED_WORDS = 1_000_000

# Maps each string in an array to its packed token IDs.
BatchEncoder = Callable[[pa.Array], pa.Array]


def make_batch_encoder(encode: Callable[[str], bytes]) -> BatchEncoder:
    return lambda texts: pa.array(
        map(encode, texts.to_numpy(zero_copy_only=False)), pa.binary()
    )


class WordCache:
    """Caches packed token IDs by word, calling `encoder` for cache misses.

    Entries are stored in Arrow arrays, which are much faster and smaller than a dict. When full,
    the cache evicts the newer half, since frequent words tend to be seen first.
    """

    def __init__(self, encoder: BatchEncoder):
        self._encode_new = encoder
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def ids_of(self, words: pa.Array) -> pa.Array:
        if len(self._words) > CACHED_WORDS:
            self._words, self._ids = (
                array[: CACHED_WORDS // 2] for array in (self._words, self._ids)
            )
        encoded = words.cast(pa.string()).dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_new(new_words)])
        return self._ids.take(cache_indices).take(encoded.indices)

    def encode(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs, and `offsets` converted from word to token offsets."""
        data, byte_offsets = flatten_bytes(self.ids_of(words))
        return data.view(TOKEN_DTYPE), byte_offsets[offsets] // TOKEN_DTYPE.itemsize
