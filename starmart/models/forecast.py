"""Forecast each name's births one year ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expm1, greatest, lit, log, log1p

from starmart.analysis.cells import CELL_KEYS, sum_births_by, filter_male_female
from starmart.functions.measures import zero_if_null
from starmart.models.regression import fit_linear_regression
from starmart.schemas import NATIONAL_NAMES
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_table

TARGET_YEAR = 2019
LAGS = (1, 2, 3)


def _with_lagged_births(national: DataFrame) -> DataFrame:
    """Sum births by name, gender and year, adding lag and cumulative features and `next_births`."""
    window = Window.partitionBy("first_name", "gender").orderBy("birth_year")

    def births_at(offset: int) -> Column:
        return zero_if_null(F.sum("births").over(window.rangeBetween(offset, offset)))

    return sum_births_by(filter_male_female(national), *CELL_KEYS).withColumns(
        {
            **{f"births_{lag}_before": births_at(-lag) for lag in LAGS},
            "peak": F.max("births").over(window),
            "years_given": count("*").over(window),
            "next_births": births_at(1),
        }
    )


def _feature_columns() -> list[Column]:
    """Return features for recent log births and for new, intermittent or near-suppressed names."""
    log_births = log1p("births")
    log_years = log("years_given")
    is_first_year = (col("years_given") == 1).cast("double")
    was_absent = [(col(f"births_{lag}_before") == 0).cast("double") for lag in LAGS]
    return [
        log_births,
        *(log1p(f"births_{lag}_before") for lag in LAGS),
        *was_absent,
        log1p("peak"),
        log_years,
        log_years * log_births,
        1 / log_births,
        is_first_year,
        is_first_year * log_births,
        was_absent[0] * log_births,
    ]


def forecast_births(national: DataFrame, target_year: int) -> DataFrame:
    """Forecast births in the target year for each name and gender present in the previous year.

    A single regression over all names is trained on the yearly change in log births before the
    target year. Without training data, it predicts no change. actual_births is included for
    evaluation.
    """
    year = col("birth_year")
    histories = _with_lagged_births(national.where(year <= target_year))
    histories = materialize(histories.where(year < target_year))
    log_births = log1p("births")
    training = histories.where(year < target_year - 1)
    fit = fit_linear_regression(
        training, _feature_columns(), log1p("next_births") - log_births
    )
    predicted = expm1(greatest(log_births + (fit.prediction if fit else 0), lit(0.0)))
    return histories.where(year == target_year - 1).select(
        "first_name",
        "gender",
        col("births").alias("previous_births"),
        col("next_births").alias("actual_births"),
        predicted.alias("predicted_births"),
    )


def name_births_forecast(
    spark: SparkSession, data_dir: str, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Return each name's out-of-sample forecast alongside its actual births."""
    return forecast_births(read_table(spark, data_dir, NATIONAL_NAMES), target_year)
