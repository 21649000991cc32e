"""Detect partial or duplicate loads from fact row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, when

from starmart.functions.rules import year_of_date
from starmart.operators.sizing import broadcast_if_small
from starmart.sources.scratch import materialize
from starmart.star import Star


def compare_volumes(
    star: Star, max_ratio: float = 1.5, max_z_score: float = 4.0
) -> DataFrame:
    """Compare each state's fact count year over year, starting from the second year.

    `finding` is 'missing', 'too_few' or 'too_many' if the counts differ by a factor above
    `max_ratio` and by more than `max_z_score` Poisson standard deviations, and 'steady' otherwise.
    """
    yearly_counts = materialize(
        star.facts.where("year_date IS NOT NULL")
        .join(broadcast_if_small(star.states), "state_id")
        .groupBy("state_code", year_of_date().alias("birth_year"))
        .count()
    )
    year_pair_expr = """inline(array(
        struct(birth_year, count AS facts, 0L AS previous_facts),
        struct(birth_year + 1 AS birth_year, 0L AS facts, count AS previous_facts)
    ))"""
    current = col("facts")
    previous = col("previous_facts")
    min_year, max_year = (
        yearly_counts.agg(agg_fn("birth_year")).scalar() for agg_fn in (F.min, F.max)
    )
    finding = (
        when(
            F.abs(current - previous) <= max_z_score * sqrt(current + previous),
            "steady",
        )
        .when(current == 0, "missing")
        .when(current * max_ratio < previous, "too_few")
        .when(current > previous * max_ratio, "too_many")
        .otherwise("steady")
    )
    return (
        yearly_counts.selectExpr("state_code", year_pair_expr)
        .groupBy("state_code", "birth_year")
        .agg(F.sum(current).alias("facts"), F.sum(previous).alias("previous_facts"))
        .where(col("birth_year").between(min_year + 1, max_year))
        .select("state_code", "birth_year", current, previous, finding.alias("finding"))
    )


def load_volume_check(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Check each state's fact counts for year-over-year anomalies."""
    return compare_volumes(Star.read(spark, data_dir, root))
