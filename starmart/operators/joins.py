"""Joins that broadcast only tables known to be small and otherwise salt hot keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from starmart.functions.measures import grand_total
from starmart.operators.sizing import fits_broadcast, shuffle_partitions
from starmart.sources.scratch import materialize

# Fraction of rows sampled to detect hot keys. It affects partitioning, never the result.
KEY_SAMPLE_FRACTION = 0.01
# A key is hot once it would fill this fraction of an average shuffle partition on its own.
HOT_PARTITION_SHARE = 0.25


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` that has few rows per key.

    Equivalent to `df.join(lookup_df, on, how)` for inner, left, left_semi, left_anti and full
    joins. The lookup table is broadcast if it is within the session's broadcast threshold. If
    neither side is, hot keys are salted. AQE skew handling is not enough: it splits neither full
    joins nor joins that read directly from an aggregate.

    Hot key detection scans the keys of `df` again, so materialize it if it is expensive to compute.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how != "full" and fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    if fits_broadcast(df):
        return df.join(lookup_df, keys, how)
    return salted_join(df, lookup_df, keys, how)


def reusable_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup_join` and materialize the result for reuse if the join requires a shuffle."""
    joined = lookup_join(df, lookup_df, on, how)
    return joined if fits_broadcast(lookup_df) else materialize(joined)


def prefilter_by_keys(lookup_df: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Prefilter `lookup_df`, keeping at least the rows whose key occurs in `df`.

    If `df` is small and `lookup_df` is large, a broadcast semi-join selects the matching rows in
    one scan, so the rest are never shuffled.
    """
    if fits_broadcast(lookup_df) or not fits_broadcast(df):
        return lookup_df
    return materialize(
        lookup_df.join(broadcast(df.select(key).distinct()), key, "left_semi")
    )


def hot_hashes(
    df: DataFrame, keys: Sequence[str], sample_fraction: float
) -> dict[int, int]:
    """Map the hash of each key too frequent for one task to the number of salts it needs.

    Key shares sum to one, so there are fewer than partitions / HOT_PARTITION_SHARE hot keys.
    Null keys are included: they match nothing, but outer joins still shuffle them.
    """
    num_slots = shuffle_partitions(df.sparkSession) / HOT_PARTITION_SHARE
    sampled_keys = df.select(*keys).sample(sample_fraction, seed=0)
    key_counts = sampled_keys.groupBy(xxhash64(*keys).alias("hash")).count()
    num_salts = ceil(col("count") / grand_total(key_counts, "count") * num_slots)
    return dict(
        key_counts.select("hash", num_salts.alias("salts")).where("salts > 1").collect()
    )


def _salt_count(salts_by_hash: Mapping[int, int], num_partitions: int) -> Column:
    """Return the salt count for `_hash`, rounded up to a power of two to limit set lookups."""
    tiers = defaultdict(list)
    for key_hash, num_salts in salts_by_hash.items():
        tiers[min(1 << (num_salts - 1).bit_length(), num_partitions)].append(
            f"{key_hash}L"
        )
    cases = (
        f"WHEN _hash IN ({', '.join(hashes)}) THEN {num_salts}"
        for num_salts, hashes in tiers.items()
    )
    return expr(f"CASE {' '.join(cases)} ELSE 1 END")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    sample_fraction: float = KEY_SAMPLE_FRACTION,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows for each salt.

    A row's salt is derived from its input partition ID. This spreads even exact duplicates and,
    unlike a random salt, is stable across task retries. Salts are added as offsets to the key's
    base partition instead of being hashed, so a key's salts never collide.
    """
    keys = list(keys)
    if df.select(keys).dtypes != lookup_df.select(keys).dtypes:
        raise TypeError(
            f"{', '.join(keys)} must have the same types on both sides to hash alike"
        )
    salts_by_hash = hot_hashes(df, keys, sample_fraction)
    if not salts_by_hash:
        return df.join(lookup_df, keys, how)

    num_partitions = shuffle_partitions(df.sparkSession)
    num_salts = _salt_count(salts_by_hash, num_partitions)
    df, lookup_df = (
        side.withColumn("_hash", xxhash64(*keys)) for side in (df, lookup_df)
    )

    def apply_salt(side: DataFrame, salt: Column) -> DataFrame:
        partition_id = expr(
            f"int((pmod(_hash, {num_partitions}) + _salt) % {num_partitions})"
        )
        salted = side.withColumn("_salt", salt).withColumn("_task", partition_id)
        return salted.drop("_hash", "_salt").repartitionById(num_partitions, "_task")

    row_salt = spark_partition_id() % num_salts
    all_salts = explode(sequence(lit(0), num_salts - 1))
    on = [*keys, "_task"]
    if how != "full":
        return (
            apply_salt(df, row_salt)
            .join(apply_salt(lookup_df, all_salts), on, how)
            .drop("_task")
        )

    # An unmatched replica's key may match under another salt, so anti-join hot keys separately.
    hot_keys = df.where(num_salts > 1).select(keys).distinct()
    unmatched = (
        lookup_df.where(num_salts > 1).join(hot_keys, keys, "left_anti").drop("_hash")
    )
    return (
        apply_salt(df.withColumn("_is_row", lit(True)), row_salt)
        .join(
            apply_salt(lookup_df.withColumn("_is_copy", num_salts > 1), all_salts),
            on,
            how,
        )
        .where("_is_row OR NOT _is_copy")
        .drop("_task", "_is_row", "_is_copy")
        .unionByName(unmatched, allowMissingColumns=True)
    )
