"""Surrogate key generation without a global sort, and surrogate key lookup by natural key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    isnotnull,
    monotonically_increasing_id,
    row_number,
    shiftright,
    shiftrightunsigned,
    try_element_at,
    xxhash64,
)

from starmart.operators.joins import lookup_join
from starmart.sources.literals import literal
from starmart.sources.scratch import materialize

BUCKET_BITS = 14
# monotonically_increasing_id() stores the partition ID above this many row number bits.
ROW_BITS = 33
# Up to this many members, a literal map lookup is faster than a broadcast join on a string key.
MAX_INLINE_MEMBERS = 128


def with_dense_ids(
    members_df: DataFrame, natural_key: str, id_column: str, after: int
) -> DataFrame:
    """Assign consecutive IDs, starting at `after + 1`, to members with distinct natural keys.

    Rows are numbered within hash buckets and offset by the total size of the preceding buckets.
    The IDs are deterministic regardless of input partitioning. Only the 2**BUCKET_BITS bucket
    sizes are processed in a single task and broadcast.
    """
    bucket = shiftrightunsigned(xxhash64(natural_key), 64 - BUCKET_BITS)
    position = row_number().over(Window.partitionBy("_bucket").orderBy(natural_key))
    numbered_df = members_df.withColumn("_bucket", bucket).withColumn(
        "_position", position
    )
    bucket_sizes_df = numbered_df.groupBy("_bucket").agg(
        F.max("_position").alias("size")
    )
    offset = F.sum("size").over(Window.orderBy("_bucket")) - col("size") + after
    offsets_df = broadcast(bucket_sizes_df.select("_bucket", offset.alias("_start")))
    member_id = (col("_start") + col("_position")).alias(id_column)
    return numbered_df.join(offsets_df, "_bucket").select(
        member_id, *members_df.columns
    )


def sparse_id(after: int) -> Column:
    """Generate unique IDs above `after` without an extra pass. Use only in the write stage.

    Each write task reserves a block of 2**33 IDs, so a bigint supports about a billion tasks.
    """
    return monotonically_increasing_id() + (after + 1)


def with_compact_ids(rows: DataFrame, id_column: str, after: int) -> DataFrame:
    """Add unique IDs above `after`, for frequent writes where `sparse_id` would overflow.

    Each partition reserves only as many IDs as the largest partition has rows. This costs one
    extra materialization.
    """
    numbered_df = materialize(rows.withColumn(id_column, monotonically_increasing_id()))
    partition_id = shiftright(id_column, ROW_BITS)
    row_index = col(id_column) % (1 << ROW_BITS)
    stride = (numbered_df.agg(F.max(row_index)).first()[0] or 0) + 1
    return numbered_df.withColumn(
        id_column, partition_id * stride + row_index + (after + 1)
    )


def min_id_per_key(dimension: DataFrame, natural_key: str, id_column: str) -> DataFrame:
    """Return the lowest ID per non-null natural key, so duplicate keys cannot fan out a join."""
    non_null_df = dimension.where(isnotnull(natural_key))
    return non_null_df.groupBy(natural_key).agg(F.min(id_column).alias(id_column))


def with_static_id(
    rows: DataFrame, dimension: DataFrame, code: str, id_column: str
) -> DataFrame:
    """Add the static dimension's lowest ID for the string key `code`, or null if unmatched.

    Small dimensions are inlined into the plan as a literal map. Larger ones use a lookup join.
    """
    lookup_df = dimension.where(isnotnull(code)).select(code, id_column)
    members = lookup_df.orderBy(desc(id_column)).limit(MAX_INLINE_MEMBERS + 1).collect()
    if len(members) > MAX_INLINE_MEMBERS:
        return lookup_join(
            rows, min_id_per_key(dimension, code, id_column), code, "left"
        )
    id_by_code = literal(dict(members), "map<string, bigint>")
    return rows.withColumn(id_column, try_element_at(id_by_code, code))
