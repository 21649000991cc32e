"""Measure state coverage of the national source and check whether suppression explains the gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    countDistinct,
    count_if,
    covar_pop,
    expr,
    greatest,
    least,
    lit,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from starmart.analysis.cells import (
    CELL_KEYS,
    STATE_COUNT,
    union_comparable_rows,
    get_common_years,
    size_band,
    aggregate_source_measures,
)
from starmart.functions.measures import zero_if_null, has_multiple_values
from starmart.functions.rules import MIN_PUBLISHED_BIRTHS, decade_start
from starmart.operators.median import exact_median
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_sources


def agreement_by_year(state: DataFrame, national: DataFrame) -> DataFrame:
    """Compute cell overlap, coverage and share distance for each year present in both sources.

    share_distance is the total variation distance between the sources' distributions over cells.
    """
    cells = aggregate_source_measures(union_comparable_rows(state, national), CELL_KEYS)
    in_state = col("state_births").isNotNull()
    in_national = col("national_births").isNotNull()
    state_share = zero_if_null("state_births") / col("state_total")
    national_share = zero_if_null("national_births") / col("national_total")
    return (
        cells.join(get_common_years(cells), "birth_year")
        .groupBy("birth_year")
        .agg(
            count_if(in_state & in_national).alias("cells_both"),
            count_if(~in_national).alias("cells_state_only"),
            count_if(~in_state).alias("cells_national_only"),
            (F.sum("state_births") / F.sum("national_births")).alias("coverage"),
            (F.sum(F.abs(state_share - national_share)) / 2).alias("share_distance"),
        )
    )


def agreement_by_size(state: DataFrame, national: DataFrame) -> DataFrame:
    """Compute the mean and exact median share deviation and the share correlation per size band."""
    cells = aggregate_source_measures(union_comparable_rows(state, national), CELL_KEYS)
    sources = ("state", "national")
    totals = cells.agg(
        struct(*(F.sum(f"{source}_births").alias(source) for source in sources))
    ).scalar()
    shares = (
        (col(f"{source}_births") / totals[source]).alias(f"{source}_share")
        for source in sources
    )
    deviations = materialize(
        cells.dropna().select(size_band().alias("band"), *shares)
    ).withColumn("deviation", expr("abs((national_share - state_share) / state_share)"))
    correlation = try_divide(
        covar_pop("state_share", "national_share"),
        stddev_pop("state_share") * stddev_pop("national_share"),
    )
    both_have_variance = has_multiple_values("state_share") & has_multiple_values(
        "national_share"
    )
    return (
        deviations.groupBy("band")
        .agg(
            count("*").alias("cells"),
            avg("deviation").alias("mean_deviation"),
            when(both_have_variance, correlation).alias("share_correlation"),
        )
        .join(
            exact_median(deviations, "band", "deviation").toDF(
                "band", "median_deviation"
            ),
            "band",
        )
        .select(
            "band", "cells", "mean_deviation", "median_deviation", "share_correlation"
        )
    )


def find_unexplained_gaps(
    state: DataFrame, national: DataFrame, state_count: int = STATE_COUNT
) -> DataFrame:
    """Find cells in common years whose gap cannot be explained by small-cell suppression.

    `finding` is 'no_national', 'state_exceeds' or 'gap_too_large'.
    """
    combined_df = union_comparable_rows(state, national)
    non_reporting_count = greatest(state_count - col("states_reporting"), lit(0))
    gap = col("national_births") - col("state_births")
    finding = (
        when(col("national_births") == 0, "no_national")
        .when(gap < 0, "state_exceeds")
        .when(gap > col("max_hidden"), "gap_too_large")
    )
    return (
        aggregate_source_measures(
            combined_df,
            CELL_KEYS,
            countDistinct("state_code").alias("states_reporting"),
        )
        .join(get_common_years(combined_df).select("birth_year"), "birth_year")
        .select(
            *CELL_KEYS,
            zero_if_null("state_births").alias("state_births"),
            zero_if_null("national_births").alias("national_births"),
            "states_reporting",
            ((MIN_PUBLISHED_BIRTHS - 1) * non_reporting_count).alias("max_hidden"),
        )
        .withColumn("finding", finding)
        .where("finding IS NOT NULL")
    )


def fit_coverage(state: DataFrame, national: DataFrame) -> DataFrame:
    """Fit a linear regression of cell coverage (capped at 1) on log national count per decade."""
    cells = aggregate_source_measures(union_comparable_rows(state, national), CELL_KEYS)
    return (
        cells.where("national_births IS NOT NULL")
        .join(get_common_years(cells), "birth_year")
        .select(
            decade_start().alias("decade_start"),
            ln("national_births").alias("x"),
            least(
                zero_if_null("state_births") / col("national_births"), lit(1.0)
            ).alias("y"),
        )
        .groupBy("decade_start")
        .agg(
            count("*").alias("cells"),
            when(has_multiple_values("x"), regr_slope("y", "x")).alias("slope"),
            when(has_multiple_values("x"), regr_intercept("y", "x")).alias("intercept"),
            when(
                has_multiple_values("x") & has_multiple_values("y"), regr_r2("y", "x")
            ).alias("r_squared"),
        )
    )


def consistency_common_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agreement metrics for each year present in both sources."""
    return agreement_by_year(*read_sources(spark, data_dir))


def consistency_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agreement metrics for each size band, from rare to popular names."""
    return agreement_by_size(*read_sources(spark, data_dir))


def suppression_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells where suppression doesn't explain the gap between the sources."""
    return find_unexplained_gaps(*read_sources(spark, data_dir))


def state_coverage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the state source's coverage as a function of name popularity, per decade."""
    return fit_coverage(*read_sources(spark, data_dir))
