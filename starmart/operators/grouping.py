"""High-cardinality aggregation with per-task memory that is independent of table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from starmart.operators.joins import KEY_SAMPLE_FRACTION, hot_hashes
from starmart.operators.sizing import (
    TASK_BYTES,
    repartition_by_size,
    estimate_scan_bytes,
)


def aggregate_by_key(
    df: DataFrame, key: Sequence[str], agg_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute `agg_func(df)`, whose groups and windows must each fall within one `key` value.

    When most groups have only a row or two, map-side aggregation saves little and holds a whole
    input split in a hash table. Rows are therefore shuffled first, and only once. Only the few hot
    keys are aggregated map-side, which keeps them from skewing a task.

    `df` is read up to three times, so materialize it if it is expensive to compute.
    """
    hot_key_hashes = (
        hot_hashes(df, key, KEY_SAMPLE_FRACTION)
        if estimate_scan_bytes(df) > TASK_BYTES
        else {}
    )
    if not hot_key_hashes:
        return agg_func(repartition_by_size(df, *key))
    hashed = df.withColumn("_hash", xxhash64(*key))
    is_hot = expr(
        f"_hash IN ({', '.join(f'{key_hash}L' for key_hash in hot_key_hashes)})"
    )
    hot_df, other_df = (
        hashed.where(condition).drop("_hash") for condition in (is_hot, ~is_hot)
    )
    return agg_func(repartition_by_size(other_df, *key)).unionByName(agg_func(hot_df))
