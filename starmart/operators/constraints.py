"""Database-style constraint checks, implemented as queries that return violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, length, lit

from starmart.operators.grouping import aggregate_by_key
from starmart.operators.joins import lookup_join
from starmart.operators.sizing import fits_broadcast
from starmart.sources.scratch import materialize


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *measures: Column
) -> DataFrame:
    """Return duplicate keys with their `row_count` and any `measures`. Nulls compare as equal."""
    row_count = count("*").alias("row_count")
    key_counts = aggregate_by_key(
        df, key, lambda part: part.groupBy(*key).agg(row_count, *measures)
    )
    return key_counts.where("row_count > 1")


def find_invalid_primary_keys(df: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate key values with their `row_count`."""
    key_counts = df.groupBy(key).agg(count("*").alias("row_count"))
    return key_counts.where(col(key).isNull() | (col("row_count") > 1))


def find_unresolved_foreign_keys(
    df: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Return foreign keys that are null or missing from the dimension, with their `row_count`."""
    key_counts = df.groupBy(key).agg(count("*").alias("row_count"))
    return key_counts.join(dimension.select(key), key, "left_anti")


def with_has_member(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Add `has_member`, true if the row's `key` exists as a primary key in the dimension.

    A large dimension is usually missing only a few keys. Joining against those missing keys
    instead avoids shuffling `df`.
    """
    if fits_broadcast(dimension):
        key_flags = dimension.select(key, lit(True).alias("has_member"))
        default = lit(False)
    else:
        missing_keys = materialize(
            find_unresolved_foreign_keys(df, dimension, key).select(key)
        )
        key_flags = missing_keys.withColumn("has_member", lit(False))
        default = isnotnull(key)
    joined = lookup_join(df, key_flags, key, "left")
    return joined.withColumn("has_member", coalesce("has_member", default))


def exceeds_max_length(column: str, limit: int) -> Column:
    """Check whether a string is longer than `limit` characters."""
    return length(column) > limit


def is_outside_domain(column: str, domain: Sequence[str]) -> Column:
    """Check whether a non-null value is outside the domain."""
    return ~col(column).isin(*domain)
