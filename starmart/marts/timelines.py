"""Yearly aggregates for the time series charts, over all states including the anonymized one."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    countDistinct,
    desc,
    lead,
    posexplode,
    sequence,
    when,
)

from starmart.functions.measures import lag_by_period, total
from starmart.operators.ranking import top_n_per_group
from starmart.seeds import ANONYMIZED_STATE_ID
from starmart.sources.scratch import materialize
from starmart.star import Star


def yearly_births(star: Star) -> DataFrame:
    """Aggregate total, female and anonymized births, distinct names and YoY change per year."""
    is_anonymized = (col("state_id") == ANONYMIZED_STATE_ID).alias("anonymized")
    yearly_totals = (
        star.dated()
        .summed("birth_year", "gender", is_anonymized)
        .groupBy("birth_year")
        .agg(
            F.sum("births").alias("births"),
            total("births", col("gender") == "F").alias("female_births"),
            total("births", col("anonymized")).alias("anonymized_births"),
            countDistinct("first_name").alias("names_used"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per year.
    previous_births = lag_by_period(
        "births", "birth_year", Window.orderBy("birth_year")
    )
    return yearly_totals.withColumn("births_change", col("births") - previous_births)


def yearly_leaders(star: Star, places: int = 10) -> DataFrame:
    """Return each year's top names, with their rank and births in the previous year.

    The previous rank may be far outside the top N. It is computed by counting the names ahead of
    each top name, which avoids sorting a whole year. The broadcasts hold `places` rows per year.
    """
    totals = materialize(
        star.dated()
        .named()
        .summed("birth_year")
        .groupBy("birth_year", "first_name")
        .agg(F.sum("births").alias("births"))
    )
    top_names = top_n_per_group(
        totals, ["birth_year"], [desc("births"), "first_name"], places
    )
    join_keys = ["birth_year", "first_name"]
    lagged = totals.withColumn("birth_year", col("birth_year") + 1)
    lagged_top = lagged.join(
        broadcast(top_names.select(*join_keys)), join_keys, "left_semi"
    )
    comparison_names = lagged.toDF("birth_year", "rival", "rival_births")
    previous_ranks = (
        comparison_names.join(broadcast(lagged_top), "birth_year")
        .where(
            "rival_births > births OR (rival_births = births AND rival <= first_name)"
        )
        .groupBy(*join_keys, col("births").alias("previous_births"))
        .agg(count("*").alias("previous_place"))
    )
    return top_names.join(broadcast(previous_ranks), join_keys, "left").selectExpr(
        "birth_year",
        "place",
        "first_name",
        "births",
        "previous_place",
        "previous_births",
        "births - previous_births AS births_change",
    )


def gapless_series(star: Star) -> DataFrame:
    """Return yearly births per name and gender from first to last year, filling gaps with 0.

    Adds a running total and a moving average over up to five years. Each window partition holds
    one row per year.
    """
    window = Window.partitionBy("first_name", "gender").orderBy("birth_year")
    gap_end_year = coalesce(lead("birth_year").over(window) - 1, "birth_year")
    return (
        star.dated()
        .named()
        .summed("gender", "birth_year")
        .groupBy("first_name", "gender", "birth_year")
        .agg(F.sum("births").alias("births"))
        .withColumn("years", sequence("birth_year", gap_end_year))
        .select(
            "first_name",
            "gender",
            "births",
            posexplode("years").alias("step", "birth_year"),
        )
        .withColumn("births", when(col("step") == 0, col("births")).otherwise(0))
        .select(
            "first_name",
            "gender",
            "birth_year",
            "births",
            F.sum("births").over(window).alias("running_births"),
            avg("births").over(window.rowsBetween(-4, 0)).alias("mean_5y"),
        )
    )


def births_over_time(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return births and distinct name counts per year."""
    return yearly_births(Star.read(spark, data_dir, root))


def trending_names(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each year's top ten names, with their rank and births in the previous year."""
    return yearly_leaders(Star.read(spark, data_dir, root))


def name_time_series(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return a gap-filled yearly time series for each name and gender."""
    return gapless_series(Star.read(spark, data_dir, root))
