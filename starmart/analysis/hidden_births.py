"""Estimate the births missing from each state's data due to small-cell suppression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from starmart.analysis.cells import (
    CELL_KEYS,
    filter_known_states,
    drop_null_cell_keys,
    union_sources,
    aggregate_source_measures,
)
from starmart.concurrency import run_concurrently
from starmart.functions.measures import zero_if_null
from starmart.operators.joins import lookup_join
from starmart.operators.sizing import spread_out
from starmart.schemas import NATIONAL_NAMES, STATE_NAMES, STATES
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_tables


def _collect_states_by_year(states: DataFrame) -> DataFrame:
    """Aggregate to one row per year with parallel `codes`, `reported` and `hidden` arrays."""
    return (
        states.groupBy("birth_year", "codes")
        .agg(F.sum("reported").alias("reported"), F.sum("hidden").alias("hidden"))
        .groupBy("birth_year")
        .agg(
            sort_array(collect_list(struct("codes", "reported", "hidden"))).alias(
                "states"
            )
        )
        .select("birth_year", "states.codes", "states.reported", "states.hidden")
    )


def _explode_states(states_by_year: DataFrame) -> DataFrame:
    return states_by_year.select(
        "birth_year", inline(arrays_zip("codes", "reported", "hidden"))
    )


def _aggregate_gaps(state: DataFrame, national: DataFrame) -> DataFrame:
    """Sum the cells' positive national-minus-state gaps by year and set of `reporting` states."""
    reporting_states = sort_array(collect_set("state_code")).alias("reporting")
    gap = zero_if_null("national_births") - zero_if_null("state_births")
    return (
        aggregate_source_measures(
            union_sources(state, national), CELL_KEYS, reporting_states
        )
        .where(gap > 0)
        .groupBy("birth_year", "reporting")
        .agg(F.sum(gap).alias("gap"))
        .transform(spread_out)
    )


def _with_suppressed_states(gaps: DataFrame, states_by_year: DataFrame) -> DataFrame:
    """Replace `reporting` with the indices of the non-reporting states in the year's `codes`."""
    reporting_expr = (
        "transform(reporting, code -> int(array_position(codes, code)) - 1)"
    )
    non_reporting_expr = (
        f"array_except(sequence(0, size(codes) - 1), {reporting_expr}) AS silent"
    )
    return lookup_join(gaps, states_by_year, "birth_year").selectExpr(
        "birth_year", "gap", non_reporting_expr
    )


def _allocate_gaps(gaps: DataFrame, states_by_year: DataFrame) -> DataFrame:
    """Recompute `hidden` by allocating gaps to non-reporting states, weighted by total births."""
    total_weight_expr = (
        "aggregate(silent, 0D, (size, at) -> size + reported[at] + hidden[at])"
    )
    allocations = (
        lookup_join(gaps, states_by_year, "birth_year")
        .withColumn("rate", expr(f"try_divide(gap, {total_weight_expr})"))
        .withColumn("at", explode("silent"))
        .selectExpr(
            "birth_year", "codes[at]", "0", "rate * (reported[at] + hidden[at])"
        )
    )
    return _collect_states_by_year(
        _explode_states(states_by_year)
        .withColumn("hidden", lit(0.0))
        .union(allocations)
    )


def allocate_suppressed_births(
    state: DataFrame, national: DataFrame, states: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return reported births and allocated national-only births for each year and state.

    Each cell's gap is allocated proportionally among the year's states that don't report the cell.
    A state's weight starts as its reported births, then also includes its allocation from the
    previous iteration. Cells with the same year and non-reporting states are split in the same
    proportions, so they are pre-aggregated into one row before iterating.
    """
    state = filter_known_states(drop_null_cell_keys(state).where("births > 0"), states)
    national = drop_null_cell_keys(national).where("births > 0")
    reported_df = state.selectExpr(
        "birth_year", "state_code codes", "births reported", "0D hidden"
    )
    states_by_year, gaps = run_concurrently(
        state.sparkSession,
        lambda: materialize(_collect_states_by_year(reported_df)),
        lambda: materialize(_aggregate_gaps(state, national)),
    )
    gaps = materialize(_with_suppressed_states(gaps, states_by_year))
    for _ in range(iterations):
        states_by_year = materialize(_allocate_gaps(gaps, states_by_year))
    return _explode_states(states_by_year).toDF(
        "birth_year", "state_code", "reported_births", "hidden_births"
    )


def hidden_births_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported and estimated suppressed births per state and year, to correct the map."""
    sources = read_tables(spark, data_dir, STATE_NAMES, NATIONAL_NAMES, STATES)
    return allocate_suppressed_births(*sources)
