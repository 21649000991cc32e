"""Exact medians of groups that are too large for one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, floor, lit, log2

from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize

MAX_SORTABLE_VALUES = 1_000_000
# Histogram bins per power of two, for each refinement pass. Bins in the last pass are narrow enough
# to contain fewer than a million distinct doubles.
RESOLUTIONS = (2**8, 2**21, 2**34)


def _bin_index(resolution: int) -> Column:
    """Return a monotonic log-scale bin index for `value`. Zero maps below every positive double."""
    return floor(coalesce(log2("value"), lit(-1100.0)) * resolution)


def _find_median_bins(candidates_df: DataFrame, group_key: str) -> DataFrame:
    """Return the one or two bins per group that contain a middle value.

    Each row includes the group's `size` and, in `below`, its value count below the first such bin.
    """
    histogram_df = candidates_df.groupBy(group_key, "bin").agg(
        count("*").alias("held"),
        F.max("size").alias("size"),
        F.max("below").alias("below"),
    )
    group_window = Window.partitionBy(group_key)
    cumulative_count = col("below") + F.sum("held").over(group_window.orderBy("bin"))
    return (
        histogram_df.select(
            group_key,
            "bin",
            coalesce("size", F.sum("held").over(group_window)).alias("size"),
            (cumulative_count - col("held")).alias("before"),
            cumulative_count.alias("through"),
        )
        .where("2 * before <= size AND 2 * through >= size")
        .select(
            group_key, "bin", "size", F.min("before").over(group_window).alias("below")
        )
    )


def exact_median(
    df: DataFrame,
    group_key: str,
    value_column: str,
    max_sort_rows: int = MAX_SORTABLE_VALUES,
) -> DataFrame:
    """Compute the exact `median` of a non-negative column per group.

    For an even count, the median is the mean of the two middle values.

    Spark's built-in percentile holds all of a group's values in one task. This function instead
    uses histograms to filter to the median bins until at most `max_sort_rows` values remain. `df`
    is scanned more than once, so it should be materialized.
    """
    candidates_df = df.where(col(value_column).isNotNull()).select(
        group_key,
        col(value_column).alias("value"),
        lit(None).cast("bigint").alias("size"),
        lit(0).alias("below"),
    )
    for resolution in RESOLUTIONS:
        if candidates_df.count() <= max_sort_rows:
            break
        binned_df = candidates_df.withColumn("bin", _bin_index(resolution))
        median_bins_df = materialize(_find_median_bins(binned_df, group_key))
        candidates_df = materialize(
            lookup_join(
                binned_df.drop("size", "below"), median_bins_df, [group_key, "bin"]
            )
        )
    middle_values_df = _find_median_bins(
        candidates_df.withColumn("bin", col("value")), group_key
    )
    return middle_values_df.groupBy(group_key).agg(avg("bin").alias("median"))
