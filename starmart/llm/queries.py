"""Run each operator on a full table in a data directory, replacing long values with digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, size, transform

from starmart.llm.corpus import read_corpus, stored, select_texts, get_tokenizer_path
from starmart.llm.embedding_dedup import near_duplicate_vectors
from starmart.llm.expressions import total
from starmart.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from starmart.llm.packing import pack_documents
from starmart.llm.personal_data import VALIDATED_KINDS, with_personal_data
from starmart.llm.quality_rules import (
    BASE_POLICY,
    PROSE_POLICY,
    compute_quality_metrics,
)
from starmart.llm.secret_scan import PATTERN_KINDS, with_secrets
from starmart.llm.sentence_pieces import encode_documents
from starmart.llm.spans import format_spans
from starmart.llm.substrings import remove_duplicate_passages
from starmart.llm.suffix_dedup import remove_spans_from_bytes, with_repeated_spans
from starmart.llm.toxicity import is_held_out, train_toxicity
from starmart.llm.word_cache import TOKEN_DTYPE

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarize `spans` as a count per base kind, a digest of those spans, and the full list."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster near-duplicate vectors within each label at cosine similarity 0.98."""
    return near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows found in an earlier document and report per-document statistics."""
    return remove_duplicate_passages(read_corpus(spark, data_dir), window=13).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) spans in each document."""
    spans_df = with_personal_data(read_corpus(spark, data_dir), column="spans")
    return _build_span_report(spans_df, VALIDATED_KINDS)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings repeated in the corpus and report per-document statistics."""
    spans = col("repeated_spans")
    return with_repeated_spans(
        select_texts(read_corpus(spark, data_dir)), length=200
    ).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        total(transform(spans, lambda span: span["end"] - span["start"])).alias(
            "n_removed"
        ),
        size(spans).cast("long").alias("n_spans"),
        sha2(remove_spans_from_bytes(col("text"), spans), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, result under the latest policy, and failure bitmask."""
    return stored(compute_quality_metrics(read_corpus(spark, data_dir))).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~BASE_POLICY.keeps()).alias("base_failed"),
        PROSE_POLICY.keeps().alias("kept"),
        "failures",
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = read_corpus(spark, data_dir)
    model_path = get_tokenizer_path(PIECE_MODEL)
    return encode_documents(docs, model_path, decode_again=True).select(
        "doc_id",
        (octet_length("token_ids") / TOKEN_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each document segment's position."""
    docs = read_corpus(spark, data_dir)
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    return pack_documents(docs, tokenizer_path, PACKING_END_ID, keep_ids=False)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and held-out flag (null if its ID is null)."""
    docs = read_corpus(spark, data_dir)
    model = train_toxicity(docs, read_corpus(spark, data_dir, "labels"))
    return model.with_score(docs).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document."""
    return _build_span_report(
        with_secrets(read_corpus(spark, data_dir), column="spans"), PATTERN_KINDS
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.8 on word bigrams."""
    return near_duplicate_classes(
        read_corpus(spark, data_dir), SimilarityConfig(2, 0.8)
    )
