"""Encode batches of text to token IDs with the tokenizers library, caching results per word."""

from __future__ import annotations

import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmart.llm import batches as arrays
from starmart.llm.word_cache import TOKEN_DTYPE, WordCache, make_batch_encoder

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD_PATTERN = f"^(?P<letters>[{_LETTERS}]+)(?P<punctuation>[!#$%&*,.:;?]*)$"
_PROBE_TEXT = "The Unbelievable  probe,\tnaïve ÉTÉ!!\nit's 1234 (twice) twice. 東京"


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes text to token IDs without adding special tokens.

    If a probe text shows that the tokenizer lowercases, drops whitespace and splits letters from
    punctuation, texts are encoded word by word, and plain Latin words are passed directly to its
    model. Otherwise, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        letters = re.findall(f"[{_LETTERS}]", bytes(range(256)).decode("latin-1"))
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in letters
        }
        self._by_model = WordCache(make_batch_encoder(self._model_ids))
        self._by_tokenizer = WordCache(make_batch_encoder(self._tokenizer_ids))
        self._words = WordCache(self._word_ids)
        probe_ids = self._words.ids_of(pa.array(_PROBE_TEXT.split())).to_pylist()
        self._goes_by_word = b"".join(probe_ids) == self._tokenizer_ids(_PROBE_TEXT)

    def _as_the_model_sees(self, letter: str) -> str:
        if normalizer := self._tokenizer.normalizer:
            letter = normalizer.normalize_str(letter)
        if pre_tokenizer := self._tokenizer.pre_tokenizer:
            letter = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
        return letter

    def _model_ids(self, letters: str) -> bytes:
        tokens = self._model.tokenize(letters.translate(self._spelling))
        return _pack_token_ids([token.id for token in tokens])

    def _tokenizer_ids(self, text: str) -> bytes:
        return _pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        return pc.binary_join_element_wise(
            self._by_model.ids_of(pc.utf8_lower(letters.fill_null(""))),
            self._by_tokenizer.ids_of(pc.coalesce(punctuation, words)),
            b"",
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and each text's offsets into it."""
        if self._goes_by_word:
            return self._words.encode(*arrays.split_words(texts))
        data, offsets = arrays.flatten_bytes(
            make_batch_encoder(self._tokenizer_ids)(texts)
        )
        return data.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize
