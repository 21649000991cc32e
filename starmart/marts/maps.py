"""State-level aggregates for the map charts. The anonymized state is excluded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, try_divide

from starmart.functions.measures import total
from starmart.functions.rules import decade_start
from starmart.operators.ranking import top_n_per_group
from starmart.plans.origins import with_listed_origin
from starmart.schemas import ORIGIN_NAMES
from starmart.seeds import LISTED_ORIGIN
from starmart.sources.tables import read_table
from starmart.star import Star


def state_births(star: Star) -> DataFrame:
    """Aggregate births by state and year, with the full state name and share of yearly births."""
    year_total = F.sum("births").over(Window.partitionBy("birth_year"))
    return (
        star.dated()
        .located()
        .checked()
        .where("resolve")
        .groupBy("state_code", "birth_year", "state_long")
        .agg(F.sum("births").alias("births"))
        .withColumn("year_share", try_divide("births", year_total))
    )


def state_favourites(star: Star, places: int = 3) -> DataFrame:
    """Return the top names per state, year and gender, with their share of the group's births."""
    group_keys = ["state_code", "birth_year", "gender"]
    facts = star.dated().located().named().view()
    name_totals = facts.groupBy(*group_keys, "first_name").agg(
        F.sum("births").alias("births")
    )
    group_totals = name_totals.groupBy(*group_keys).agg(
        F.sum("births").alias("group_births")
    )
    share = try_divide("births", "group_births")
    return (
        top_n_per_group(name_totals, group_keys, [desc("births"), "first_name"], places)
        .join(group_totals, group_keys)
        .select(
            *group_keys, "place", "first_name", "births", share.alias("group_share")
        )
    )


def listed_share(star: Star, origin_names: DataFrame) -> DataFrame:
    """Compute listed names' birth share per state and decade, and lift over the national share."""
    enriched_star = star._replace(names=with_listed_origin(star.names, origin_names))
    window = Window.partitionBy("decade_start")
    national_share = try_divide(
        F.sum("listed_births").over(window), F.sum("births").over(window)
    )
    return (
        enriched_star.dated()
        .located()
        .summed("state_code", decade_start().alias("decade_start"))
        .groupBy("state_code", "decade_start")
        .agg(
            F.sum("births").alias("births"),
            total("births", col("origin") == LISTED_ORIGIN).alias("listed_births"),
        )
        .withColumn("listed_share", try_divide("listed_births", "births"))
        .withColumn("lift", try_divide("listed_share", national_share))
    )


def births_by_state(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return births per state and year."""
    return state_births(Star.read(spark, data_dir, root))


def top_names_by_state(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the top three names per state, year and gender."""
    return state_favourites(Star.read(spark, data_dir, root))


def origin_share_by_state(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the share of births with a name on the origin list, per state and decade."""
    return listed_share(
        Star.read(spark, data_dir, root), read_table(spark, data_dir, ORIGIN_NAMES)
    )
