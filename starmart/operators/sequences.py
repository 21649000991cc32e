"""Row numbers, lag and lead per key, for skewed keys with too many rows for one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
)

from starmart.functions.measures import zero_if_null
from starmart.sources.scratch import materialize


def split_into_segments(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Range-partition `df` by `key` and `order_by`, and add the partition ID as `segment`.

    A hot key spans several segments. The result is materialized because Spark resamples the range
    boundaries on every evaluation.
    """
    partitioned_df = df.repartitionByRange(key, order_by)
    return materialize(partitioned_df.withColumn("segment", spark_partition_id()))


def with_lag_and_lead(
    segments_df: DataFrame, key: str, order_by: str, value_column: str
) -> DataFrame:
    """Add each row's `position` within its key, and the `previous` and `next` row's `value_column`.

    `segments_df` is the output of `split_into_segments`, or a subset of it. Keys and values must be
    non-null, and `order_by` must be unique within a key. Windows run within segments. Offsets and
    values across segment boundaries come from a summary with at most two rows per segment, since
    a boundary splits at most one key.
    """
    key_window = Window.partitionBy(key).orderBy("segment")
    boundaries_df = (
        segments_df.groupBy(key, "segment")
        .agg(
            count("*").alias("size"),
            min_by(value_column, order_by).alias("first"),
            max_by(value_column, order_by).alias("last"),
        )
        .select(
            key,
            "segment",
            (F.sum("size").over(key_window) - col("size")).alias("_rows_before"),
            lag("last").over(key_window).alias("_value_before"),
            lead("first").over(key_window).alias("_value_after"),
        )
        .where("_value_before IS NOT NULL OR _value_after IS NOT NULL")
    )
    segment_window = Window.partitionBy(key, "segment").orderBy(order_by)
    return segments_df.join(broadcast(boundaries_df), [key, "segment"], "left").select(
        *segments_df.columns,
        (zero_if_null("_rows_before") + row_number().over(segment_window)).alias(
            "position"
        ),
        coalesce(lag(value_column).over(segment_window), "_value_before").alias(
            "previous"
        ),
        coalesce(lead(value_column).over(segment_window), "_value_after").alias("next"),
    )
