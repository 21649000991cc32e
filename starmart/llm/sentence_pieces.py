"""SentencePiece-compatible BPE encoding and decoding of documents.

The sentencepiece library is only used to load the model. Encoding is done by `prefix_table`.
"""

from __future__ import annotations

import re
from functools import cached_property
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from starmart.llm import batches as arrays
from starmart.llm.batches import Batches
from starmart.llm.corpus import select_utf8_texts
from starmart.llm.prefix_table import PrefixTable
from starmart.llm.word_cache import TOKEN_DTYPE, WordCache, make_batch_encoder

SPACE_MARK = "▁"
# Exercises a model's normalization, whitespace handling and byte fallback.
_PROBE_TEXT = "  Ｔhe ﬁrst\tunbelievable   probe,\nnaïve \U0010fffd 12345 "
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _pack_token_id(token_id: int) -> bytes:
    return token_id.to_bytes(TOKEN_DTYPE.itemsize, "little")


class SentencePieceCodec:
    """Codec for a BPE model with byte fallback whose only normalization is a prepended space."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        self._scores = {}
        self._ids = {}
        self._byte_ids = {}
        surfaces = []
        for token_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
            if processor.is_byte(token_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                self._byte_ids[surfaces[-1][0]] = _pack_token_id(token_id)
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._scores[piece], self._ids[piece] = processor.get_score(
                    token_id
                ), _pack_token_id(token_id)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        space_prefixed_ids = b"".join(
            packed_id for piece, packed_id in self._ids.items() if piece.startswith(" ")
        )
        self._is_spaced = np.isin(
            np.arange(len(surfaces)), np.frombuffer(space_prefixed_ids, TOKEN_DTYPE)
        )
        self._words = WordCache(make_batch_encoder(self._encode_word))

    @cached_property
    def _table(self) -> PrefixTable:
        return PrefixTable(self._scores)

    def check_supported(self) -> None:
        """Raise `ValueError` if this codec cannot reproduce the model's encoding."""
        is_supported = (
            len(self._byte_ids) == 256
            and set("".join(self._scores)) <= self._scores.keys()
            and not any(re.search("[^ ] ", piece) for piece in self._scores)
            and np.frombuffer(
                self.encode(pa.array([_PROBE_TEXT]))[0].as_py(), TOKEN_DTYPE
            ).tolist()
            == self._library.encode(_PROBE_TEXT, add_bos=True, add_eos=True)
        )
        if not is_supported:
            raise ValueError(
                "expected a BPE model with byte fallback that leaves text as it is"
            )

    def _encode_word(self, word: str) -> bytes:
        if (pieces := self._table.split(word)) is not None:
            return b"".join([self._ids[piece] for piece in pieces])
        parts = (
            (in_vocab, "".join(run))
            for in_vocab, run in groupby(word, self._ids.__contains__)
        )
        return b"".join(
            (
                self._encode_word(part)
                if in_vocab
                else b"".join(map(self._byte_ids.get, part.encode()))
            )
            for in_vocab, part in parts
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token IDs, including BOS and EOS."""
        data, offsets = arrays.flatten_bytes(
            pc.replace_substring(texts, SPACE_MARK, " ")
        )
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + arrays.sizes_to_offsets(is_nonempty)
        # No piece has a space after a non-space character, so no merge crosses these split points.
        is_space = data == ord(" ")
        splits = np.zeros(len(data) + 1, bool)
        splits[1:-1] = is_space[1:] & ~is_space[:-1]
        splits[offsets] = True
        splits = np.flatnonzero(splits)
        words = arrays.to_binary_array(data, splits).view(pa.string())
        ids, id_offsets = self._words.encode(words, np.searchsorted(splits, offsets))
        special_ids = np.tile(
            [self._library.bos_id(), self._library.eos_id()], len(texts)
        )
        ids = np.insert(ids, np.repeat(id_offsets, 2)[1:-1], special_ids)
        return arrays.to_binary_array(ids, id_offsets + 2 * np.arange(len(id_offsets)))

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each sequence of packed token IDs. Each invalid UTF-8 byte becomes U+FFFD."""
        packed, packed_offsets = arrays.flatten_bytes(encoded)
        ids = packed.view(TOKEN_DTYPE)
        data, token_offsets = arrays.flatten_bytes(self._surfaces.take(ids))
        offsets = token_offsets[packed_offsets // TOKEN_DTYPE.itemsize]
        has_prefix = np.diff(offsets) > 0
        first_nonempty = (
            np.searchsorted(token_offsets, offsets[:-1][has_prefix], "right") - 1
        )
        has_prefix[has_prefix] = self._is_spaced[ids[first_nonempty]]
        data = np.delete(data, offsets[:-1][has_prefix])
        texts = arrays.to_binary_array(
            data, offsets - arrays.sizes_to_offsets(has_prefix)
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [text.translate(_ESCAPED_BYTES) for text in escaped], pa.string()
            )


def _read_model(model_path: str) -> bytes:
    model_proto = Path(model_path).read_bytes()
    SentencePieceCodec(model_proto).check_supported()
    return model_proto


def encode_documents(
    docs: DataFrame, model_path: str, decode_again: bool = False
) -> DataFrame:
    """Tokenize each row, returning `doc_id` and `token_ids` packed as little-endian uint32.

    Token IDs include BOS and EOS. `decode_again` adds `decoded_text` for a round-trip check in the
    same pass. The model is shipped to executors in the task closure.

    Null text is treated as empty and yields only BOS and EOS. Texts are never truncated. Null and
    duplicate document IDs pass through, other columns are ignored, and empty input produces empty
    output.
    """
    model_proto = _read_model(model_path)

    def encode_partition(batches: Batches) -> Batches:
        codec = None
        for chunk in arrays.iter_chunks(batches):
            codec = codec or SentencePieceCodec(model_proto)
            columns = {
                "doc_id": chunk["doc_id"],
                "token_ids": codec.encode(chunk["text"]),
            }
            if decode_again:
                columns["decoded_text"] = codec.decode(columns["token_ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, token_ids binary" + (
        ", decoded_text string" if decode_again else ""
    )
    return select_utf8_texts(docs).mapInArrow(encode_partition, schema)


def decode_documents(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode `token_ids`, returning `doc_id` and `text`. Null `token_ids` yield an empty string."""
    model_proto = _read_model(model_path)

    def decode_partition(batches: Batches) -> Batches:
        codec = SentencePieceCodec(model_proto)
        for chunk in arrays.iter_chunks(batches, "token_ids"):
            texts = codec.decode(chunk["token_ids"])
            yield pa.record_batch({"doc_id": chunk["doc_id"], "text": texts})

    tokens_df = encoded_df.selectExpr("CAST(doc_id AS long) AS doc_id", "token_ids")
    return tokens_df.mapInArrow(decode_partition, "doc_id long, text string")
