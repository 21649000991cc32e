"""Recover state rows that the loader rejects only because of a code's case or padding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from starmart.functions.text import lower_and_trim
from starmart.operators.sizing import broadcast_if_small
from starmart.plans.state_load import validate_state_rows
from starmart.schemas import GENDERS, STATE_NAMES, STATES
from starmart.sources.tables import read_tables


def _normalize_code(rows: DataFrame, dimension: DataFrame, column: str) -> DataFrame:
    """Replace each code with the dimension's canonical form, leaving ambiguous codes unchanged."""
    canonical_codes = (
        dimension.groupBy(lower_and_trim(column).alias("_folded"))
        .agg(when(F.min(column) == F.max(column), F.min(column)).alias("_spelling"))
        .transform(broadcast_if_small)
    )
    return (
        rows.join(canonical_codes, lower_and_trim(column) == col("_folded"), "left")
        .withColumn(column, coalesce("_spelling", column))
        .drop("_folded", "_spelling")
    )


def tidy_codes(rows: DataFrame, states: DataFrame, genders: DataFrame) -> DataFrame:
    """Normalize the case and padding of state and gender codes, e.g. in a loader's `prepare` hook."""
    return _normalize_code(
        _normalize_code(rows, states, "state_code"), genders, "gender"
    )


def find_recoverable_rows(
    rows: DataFrame, states: DataFrame, genders: DataFrame
) -> DataFrame:
    """Return rejected rows that are valid after code normalization, with their original `problem`."""
    rejected_rows = validate_state_rows(rows, states, genders).refused
    normalized_rows = tidy_codes(
        rejected_rows.selectExpr(*STATE_NAMES.columns, "problem AS had"),
        states,
        genders,
    )
    recovered_rows = validate_state_rows(normalized_rows, states, genders).loadable
    return recovered_rows.selectExpr(*STATE_NAMES.columns, "had AS problem")


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected state rows that code normalization would recover from quarantine."""
    return find_recoverable_rows(
        *read_tables(spark, data_dir, STATE_NAMES, STATES, GENDERS)
    )
