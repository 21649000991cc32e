"""Detect likely data entry errors in the state source's birth counts before loading.

Counts are compared on a log scale, where an extra or missing digit is the same error at any
magnitude.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expm1,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    try_divide,
    when,
)

from starmart.analysis.cells import CELL_KEYS, drop_null_cell_keys, union_sources
from starmart.functions.measures import zero_if_null
from starmart.functions.rules import MIN_PUBLISHED_BIRTHS, is_valid_year
from starmart.models.regression import RegressionFit, fit_linear_regression
from starmart.operators.joins import lookup_join
from starmart.schemas import STATE_NAMES
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_sources

STATE_CELL_KEYS = [*CELL_KEYS, "state_code"]
CONTEXT_FEATURES = ("nation", "other_states", "other_years", "all_names")
# Lower bound on the RMSE used for scoring, to guard against an overconfident model.
MIN_ERROR = 0.2


def _log_births(births: Column | str) -> Column:
    return log1p(greatest(births, lit(0)))


def _leave_one_out_mean(*partition_cols: str) -> Column:
    """Average `level` over the partition's other cells, so an outlier cannot bias its baseline."""
    window = Window.partitionBy("first_name", "gender", *partition_cols)
    peer_count = count("level").over(window) - isnotnull("level").cast("int")
    return try_divide(F.sum("level").over(window) - zero_if_null("level"), peer_count)


def _build_cell_features(state: DataFrame, national: DataFrame) -> DataFrame:
    """Compute each state cell's mean `level`, `lowest` and `highest` count, and CONTEXT_FEATURES.

    The features are the name's log births nationally, in other states that year and in other years
    of that state, and the mean log births of all names in that state and year. State counts below
    the publication threshold are excluded from the means. Rows are aggregated first, so a name has
    one row per state and year.
    """
    births = col("state_births")
    national_level = F.max("nation").over(Window.partitionBy(*CELL_KEYS))
    cells = materialize(
        union_sources(state, national)
        .groupBy(*STATE_CELL_KEYS)
        .agg(
            avg(when(births >= MIN_PUBLISHED_BIRTHS, _log_births(births))).alias(
                "level"
            ),
            F.min(births).alias("lowest"),
            F.max(births).alias("highest"),
            log1p(F.sum("national_births")).alias("nation"),
        )
        .repartition("first_name", "gender")
        .withColumns(
            {
                "nation": national_level,
                "other_states": _leave_one_out_mean("birth_year"),
                "other_years": _leave_one_out_mean("state_code"),
            }
        )
        .where("state_code IS NOT NULL")
    )
    mean_levels = cells.groupBy("state_code", "birth_year").agg(
        avg("level").alias("all_names")
    )
    return lookup_join(cells, materialize(mean_levels), ["state_code", "birth_year"])


def _feature_columns() -> list[Column]:
    """Return each context feature, its null indicator and its interaction with `all_names`."""
    features = []
    for name in CONTEXT_FEATURES:
        features += [
            zero_if_null(name),
            isnull(name),
            zero_if_null(name) * zero_if_null("all_names"),
        ]
    return features


def _rank_by_score(anomalies: DataFrame) -> DataFrame:
    """Rank rows via counts per score. Rounded log scores take only a few thousand values."""
    rows_ahead = F.sum("count").over(Window.orderBy(desc("anomaly_score"))) - col(
        "count"
    )
    ranks = (
        anomalies.groupBy("anomaly_score").count().withColumn("place", rows_ahead + 1)
    )
    return anomalies.join(broadcast(ranks), "anomaly_score").select(
        "place", *anomalies.columns
    )


def rank_anomalies(
    state: DataFrame, national: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return state rows whose count is at least `threshold` standard errors from the prediction.

    A regression predicts the count from the context features of the row's cell. `place` is the
    1-based rank by anomaly_score; ties share a rank. A threshold of 0 ranks every row that has a
    name, gender, state, valid year and count.
    """
    state = (
        drop_null_cell_keys(state)
        .where(is_valid_year())
        .dropna(subset=["state_code", "births"])
    )
    cells = _build_cell_features(
        state,
        drop_null_cell_keys(national).where(is_valid_year() & (col("births") > 0)),
    )
    fit = fit_linear_regression(
        cells.where("level IS NOT NULL"), _feature_columns(), col("level")
    )
    expected, rmse = fit or RegressionFit(
        coalesce(*CONTEXT_FEATURES[1:], _log_births("lowest")), MIN_ERROR
    )

    def compute_score(births_col: str) -> Column:
        return F.round(
            F.abs(_log_births(births_col) - col("expected")) / max(rmse, MIN_ERROR), 2
        )

    anomalous_cells = materialize(
        cells.withColumn("expected", expected)
        .where(greatest(compute_score("lowest"), compute_score("highest")) >= threshold)
        .select(*STATE_CELL_KEYS, "expected")
    )
    direction = when(_log_births("births") > col("expected"), "too_high").otherwise(
        "too_low"
    )
    scored = lookup_join(state, anomalous_cells, STATE_CELL_KEYS).select(
        *STATE_NAMES.columns,
        expm1("expected").alias("expected_births"),
        direction.alias("direction"),
        compute_score("births").alias("anomaly_score"),
    )
    return _rank_by_score(materialize(scored.where(col("anomaly_score") >= threshold)))


def count_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state rows with anomalous counts, ranked by descending anomaly score."""
    return rank_anomalies(*read_sources(spark, data_dir))
