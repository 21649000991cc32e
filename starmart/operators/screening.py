"""Semi and anti joins that minimize shuffling of very large rows, such as whole files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, getbit, pmod, shiftright, xxhash64

from starmart.operators.sizing import fits_broadcast, materialize_for_size_stats
from starmart.sources.scratch import materialize

# Maximum Bloom filter size in 64-bit words (one per row), regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 20


def _split_by_bloom_filter(
    rows: DataFrame, listed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches by a Bloom filter on `listed`."""
    key_hash = xxhash64(*listed.columns)
    word_index = pmod(shiftright(key_hash, 6), BLOOM_FILTER_WORDS)
    bit_index = pmod(key_hash, 64).cast("int")
    bits_by_word = listed.select(
        word_index.alias("_word"), bit_index.alias("_bit")
    ).groupBy("_word")
    bloom_filter_df = broadcast(bits_by_word.agg(expr("bit_or(1L << _bit) AS _bits")))
    probed_df = rows.withColumn("_word", word_index).join(
        bloom_filter_df, "_word", "left"
    )
    might_match = getbit("_bits", bit_index).eqNullSafe(1)
    return probed_df.where(might_match).select(rows.columns), probed_df.where(
        ~might_match
    ).select(rows.columns)


def without(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """Anti join `rows` on all columns of `listed`, shuffling at most the possible matches."""
    listed = materialize_for_size_stats(listed)
    if fits_broadcast(listed):
        return rows.join(broadcast(listed), listed.columns, "left_anti").select(
            rows.columns
        )
    candidates_df, unmatched_df = _split_by_bloom_filter(rows, listed)
    return unmatched_df.unionByName(
        candidates_df.join(listed, listed.columns, "left_anti")
    )


def only(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """Semi join `rows` to `listed`, shuffling at most the likely matches or likely non-matches."""
    join_keys = listed.columns
    listed = materialize_for_size_stats(listed)
    if fits_broadcast(listed):
        return rows.join(broadcast(listed), join_keys, "left_semi").select(rows.columns)
    unmatched_keys_df = materialize(
        rows.select(join_keys).join(listed, join_keys, "left_anti")
    )
    if unmatched_keys_df.count() < listed.count():
        return without(rows.dropna(subset=join_keys), unmatched_keys_df)
    return (
        _split_by_bloom_filter(rows, listed)[0]
        .join(listed, join_keys, "left_semi")
        .select(rows.columns)
    )
