"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from starmart.llm.corpus import (
    read_corpus,
    stored,
    get_tokenizer_path,
    unique_column_name,
)
from starmart.llm.near_duplicates import SimilarityConfig, remove_near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.queries import PACKING_END_ID, PACKING_TOKENIZER
from starmart.llm.secret_scan import redact_secrets
from starmart.llm.suffix_dedup import remove_spans_from_text, with_repeated_spans
from starmart.llm.toxicity import train_toxicity


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on `labels` and drop toxic documents. Null and empty texts are kept."""
    return train_toxicity(docs, read_corpus(spark, sf_dir, "labels")).without_toxic(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster, plus all rows with no words or no id."""
    return remove_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring, preserving all rows and null texts."""
    spans_col = unique_column_name(docs, "repeats")
    text = col("text")
    deduped_text = when(
        size(spans_col) > 0, remove_spans_from_text(text, col(spans_col))
    ).otherwise(text)
    return _update_char_counts(
        with_repeated_spans(docs, 200, spans_col)
        .withColumn("text", deduped_text)
        .drop(spans_col)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, preserving all rows and null texts."""
    return _update_char_counts(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and positions in 4096-token sequences."""
    return pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
