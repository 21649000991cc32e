import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm import word_cache
from starmart.llm.corpus import get_tokenizer_path
from starmart.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from starmart.llm.queries import PACKING_TOKENIZER, PIECE_MODEL
from starmart.llm.sentence_pieces import (
    SentencePieceCodec,
    decode_documents,
    encode_documents,
)
from starmart.llm.tokenizing import TextEncoder
from starmart.llm.word_cache import TOKEN_DTYPE
from tests.llm.corpora import build_edge_case_corpus, collect_row_counts, documents

FRAGMENTS = [
    " ",
    " " * 7,
    "▁",
    "\n",
    "\r",
    "\x0b",
    "the",
    "ing",
    "aa",
    "É",
    "ß",
    "J̌",
    "'s",
]
FRAGMENTS += ["...", "!", "=", "<s>", "<|endoftext|>", "Σ", "\xa0", "\x1c", "12"]
TEXT = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
TEXTS = st.lists(TEXT, min_size=1)


def packed(ids):
    return np.array(ids, TOKEN_DTYPE).tobytes()


@cache
def piece_models():
    model = Path(get_tokenizer_path(PIECE_MODEL)).read_bytes()
    return SentencePieceCodec(model), SentencePieceProcessor(
        model_proto=model, add_bos=True, add_eos=True
    )


@cache
def text_encoders(name=PACKING_TOKENIZER):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def compute_expected_chunks(rows, window):
    reference = text_encoders()[1]
    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), window):
            chunk = ids[start : start + window]
            expected[
                doc_id, start, len(chunk), zlib.crc32(packed(chunk)), len(ids)
            ] += 1
    return expected


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_prefix_table_encoding_matches_sentencepiece(texts):
    codec, reference = piece_models()
    assert codec.encode(pa.array(texts)).to_pylist() == [
        packed(reference.encode(t)) for t in texts
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999)), min_size=1))
def test_decoding_arbitrary_ids_matches_sentencepiece(rows):
    codec, reference = piece_models()
    decoded = codec.decode(pa.array(map(packed, rows), pa.binary()))
    assert decoded.to_pylist() == [reference.decode(ids) for ids in rows]


@pytest.mark.parametrize("rows", [build_edge_case_corpus(), []], ids=["odd", "empty"])
def test_documents_encode_and_decode(spark, rows):
    reference = piece_models()[1]
    model_path = get_tokenizer_path(PIECE_MODEL)
    expected = [(doc_id, reference.encode(text or "")) for doc_id, text in rows]
    encoded_df = encode_documents(documents(spark, rows), model_path, decode_again=True)
    assert collect_row_counts(encoded_df) == Counter(
        (doc_id, packed(ids), reference.decode(ids)) for doc_id, ids in expected
    )
    assert collect_row_counts(
        decode_documents(encoded_df, model_path)
    ) == collect_row_counts(encoded_df, "doc_id", "decoded_text")


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.sampled_from([PACKING_TOKENIZER, "byte_bpe_50k.json"]))
def test_cached_word_encoding_matches_full_text_encoding(texts, name):
    encoder, reference = text_encoders(name)
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_full_cache_evicts_newer_words(monkeypatch):
    monkeypatch.setattr(word_cache, "CACHED_WORDS", 4)
    cache_misses = []
    token_cache = word_cache.WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or words.cast(pa.binary())
    )
    for letters in "abab", "cde", "eba":
        assert (
            b"".join(token_cache.ids_of(pa.array(list(letters))).to_pylist())
            == letters.encode()
        )
    assert "".join(cache_misses) == "abcdee"


@pytest.mark.parametrize("window", [1, 64, 100])
def test_segment_tree_selects_best_fit_bin(window):
    rng, packer, bin_sizes = random.Random(0), BestFitPacker(window), []
    for length in (rng.randint(1, window) for _ in range(500)):
        best_fit_size = max(
            (size for size in bin_sizes if size + length <= window), default=0
        )
        bin_index, offset = packer.place(length)
        bin_sizes += [0] * (bin_index == len(bin_sizes))
        assert offset == bin_sizes[bin_index] == best_fit_size
        bin_sizes[bin_index] += length


def test_packs_every_token_once_without_gaps_and_with_little_padding(spark):
    rows, window = build_edge_case_corpus(), 512
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    chunks_df = pack_documents(
        documents(spark, rows), tokenizer_path, 2, window, shard_documents=80
    )
    chunks = sorted(chunks_df.collect(), key=lambda chunk: chunk.offset)
    assert Counter(chunk[:5] for chunk in chunks) == compute_expected_chunks(
        rows, window
    )

    sequences = defaultdict(list)
    for chunk in chunks:
        assert chunk.offset == len(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id] += np.frombuffer(
            chunk.token_ids, TOKEN_DTYPE
        ).tolist()
    sizes = [len(ids) for ids in sequences.values()]
    assert max(sizes) <= window and sum(sizes) >= 0.9 * window * len(sizes)
    for sequence_id, size, ids in assemble_sequences(chunks_df, 7, window).collect():
        padding = [7] * (window - size) if size.bit_count() > 1 else []
        assert ids == packed(sequences[sequence_id] + padding)

    repacked_df = pack_documents(
        documents(spark, rows[::-1], 2), tokenizer_path, 2, window, False, 80
    )
    assert collect_row_counts(repacked_df) == Counter(chunk[:7] for chunk in chunks)


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    docs_df = spark.sql(
        "SELECT * FROM VALUES (1, string(X'61FF')), (2, 'a\ufffd') AS (doc_id, text)"
    )
    assert (
        len(
            collect_row_counts(
                encode_documents(docs_df, get_tokenizer_path(PIECE_MODEL)), "token_ids"
            )
        )
        == 1
    )
    assert (
        len(
            collect_row_counts(
                pack_documents(docs_df, get_tokenizer_path(PACKING_TOKENIZER), 2),
                "token_ids",
            )
        )
        == 1
    )


def test_packing_handles_empty_input(spark):
    assert (
        pack_documents(
            documents(spark, []), get_tokenizer_path(PACKING_TOKENIZER), 2
        ).count()
        == 0
    )
