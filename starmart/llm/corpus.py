"""Helpers for reading corpus tables, keying document rows and materializing intermediate results."""

from __future__ import annotations

import os
from collections.abc import Callable
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from starmart.operators.sizing import estimate_scan_bytes
from starmart.sources.scratch import materialize, scratch_scope

_ROW_GROUP_MB = 128
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table.

    A single small file may have only one row group, so it is repartitioned for parallelism.
    """
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    size_mb = estimate_scan_bytes(df) >> 20
    if 1 < size_mb <= _ROW_GROUP_MB and len(df.inputFiles()) == 1:
        return df.repartition(min(size_mb, spark.sparkContext.defaultParallelism))
    return df


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file under TOKENIZER_DIR."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def _doc_id() -> Column:
    return col("doc_id").cast("long")


def _row_key() -> Column:
    return xxhash64(_doc_id(), text_or_empty())


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(_doc_id().alias("doc_id"), text_or_empty().alias("text"))


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Apply `select_texts` and replace invalid UTF-8, which Python cannot decode, with U+FFFD."""
    return select_texts(docs).withColumn("text", make_valid_utf8("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Apply `select_texts` and add a `row_key` to distinguish texts with a duplicate or null id."""
    return select_texts(docs).withColumn("row_key", _row_key())


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `rows`."""
    existing_columns = {column.lower() for column in rows.columns}
    while name in existing_columns:
        name += "_"
    return name


def join_by_row_key(docs: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    """Add `column` from `lookup_df` to `docs` with a left join on `row_key` and `doc_id`."""
    struct_name = unique_column_name(docs, "found")
    lookup_row = col(struct_name)
    join_condition = (_row_key() == lookup_row["row_key"]) & _doc_id().eqNullSafe(
        lookup_row["doc_id"]
    )
    joined = docs.join(
        lookup_df.select(struct("*").alias(struct_name)), join_condition, "left"
    )
    return joined.withColumn(column, lookup_row[column]).drop(struct_name)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared scratch directory and clean up the upstream shuffle files.

    These files otherwise remain until garbage collection, so a corpus-sized shuffle per step
    would accumulate on the executors' disks.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def keeping_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate data."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope(rows.sparkSession):
            return outer_context.run(stored, operator(rows, *args, **kwargs))

    return wrapper
