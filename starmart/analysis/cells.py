"""Cleaned views of the raw sources, shared by the analyses.

A cell is one (name, gender, year) combination. Rows with duplicate keys are summed, and strings
are matched exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from starmart.functions.rules import MIN_PUBLISHED_BIRTHS, is_countable
from starmart.operators.keys import with_static_id

CELL_KEYS = ["first_name", "gender", "birth_year"]

STATE_COUNT = 51
# Above this national count, every state could report a name even if it were spread evenly.
POPULAR_BIRTHS_THRESHOLD = MIN_PUBLISHED_BIRTHS * STATE_COUNT
RARE_BIRTHS_THRESHOLD = 250


def size_band() -> Column:
    """Bucket national_births into 'rare', 'between' or 'popular'."""
    births = col("national_births")
    return (
        when(births < RARE_BIRTHS_THRESHOLD, "rare")
        .when(births > POPULAR_BIRTHS_THRESHOLD, "popular")
        .otherwise("between")
    )


def drop_null_cell_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null name, gender or year."""
    return df.where(" AND ".join(f"{column} IS NOT NULL" for column in CELL_KEYS))


def union_sources(state: DataFrame, national: DataFrame) -> DataFrame:
    """Union both sources, renaming births to state_births and national_births respectively."""
    return state.withColumnRenamed("births", "state_births").unionByName(
        national.withColumnRenamed("births", "national_births"),
        allowMissingColumns=True,
    )


def aggregate_source_measures(
    df: DataFrame, group_cols: list[str], *measures: Column
) -> DataFrame:
    """Sum each source's births per group. A missing source yields null, as in a full outer join."""
    sums = (
        F.sum(column).alias(column) for column in ("state_births", "national_births")
    )
    return df.groupBy(*group_cols).agg(*sums, *measures)


def union_comparable_rows(state: DataFrame, national: DataFrame) -> DataFrame:
    """Union the countable rows of both sources, excluding those with null cell keys."""
    return union_sources(
        drop_null_cell_keys(state).where(is_countable()),
        drop_null_cell_keys(national).where(is_countable()),
    )


def get_matched_cells(state: DataFrame, national: DataFrame) -> DataFrame:
    """Return the cells present in both sources, with their state and national birth totals."""
    return aggregate_source_measures(
        union_comparable_rows(state, national), CELL_KEYS
    ).dropna()


def get_common_years(df: DataFrame) -> DataFrame:
    """Return totals for the years present in both sources, given comparable rows or cells.

    The result has at most 9,000 rows, so it is safe to broadcast.
    """
    totals = aggregate_source_measures(df, ["birth_year"]).dropna()
    return broadcast(totals.toDF("birth_year", "state_total", "national_total"))


def filter_male_female(df: DataFrame) -> DataFrame:
    """Keep countable rows with gender M or F."""
    return df.where(is_countable() & col("gender").isin("M", "F"))


def sum_births_by(df: DataFrame, *group_cols: str | Column) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.sum("births").alias("births"))


def filter_known_states(state: DataFrame, states: DataFrame) -> DataFrame:
    """Keep rows whose state_code exists in the states dimension."""
    joined_df = with_static_id(state, states, "state_code", "state_id")
    return joined_df.where("state_id IS NOT NULL").drop("state_id")
