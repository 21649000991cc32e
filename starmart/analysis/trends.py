"""Name popularity trends in the national source.

Births are first summed by name, gender and year, so per-name windows hold one row per year.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lag,
    least,
    lit,
    log2,
    max_by,
    struct,
    when,
)

from starmart.analysis.cells import CELL_KEYS, sum_births_by, filter_male_female
from starmart.functions.measures import lag_by_period, zero_if_null, total
from starmart.functions.rules import decade_start
from starmart.operators.ranking import top_n_per_group
from starmart.schemas import NATIONAL_NAMES
from starmart.sources.tables import read_table

COHORT_KEYS = ["birth_year", "gender"]
TOP_NAMES = 10


def find_top_movers(national: DataFrame, top_n: int = 5) -> DataFrame:
    """Find the top year-over-year gainers and losers per gender, including new and dropped names."""
    valid_df = filter_male_female(national)
    yoy_df = valid_df.selectExpr(*CELL_KEYS, "births", "NULL AS previous_births").union(
        valid_df.selectExpr("first_name", "gender", "birth_year + 1", "NULL", "births")
    )
    sums = [total(column).alias(column) for column in ("births", "previous_births")]
    comparable_cohorts = (
        yoy_df.groupBy(*COHORT_KEYS)
        .agg(*sums)
        .where("births > 0 AND previous_births > 0")
    )
    change = col("births") - col("previous_births")
    direction = when(change > 0, "rising").otherwise("falling")
    movers = (
        yoy_df.groupBy(*CELL_KEYS)
        .agg(*sums)
        .where(change != 0)
        .join(broadcast(comparable_cohorts.select(*COHORT_KEYS)), COHORT_KEYS)
        .withColumns({"births_change": change, "direction": direction})
    )
    order_by = [F.abs("births_change").desc(), "first_name"]
    return top_n_per_group(movers, [*COHORT_KEYS, "direction"], order_by, top_n).select(
        *COHORT_KEYS,
        "direction",
        "place",
        "first_name",
        "births",
        "previous_births",
        "births_change",
    )


def compute_life_cycles(national: DataFrame) -> DataFrame:
    """Compute the first, peak, median and last year and the longest streak per name and gender."""
    name_window = Window.partitionBy("first_name", "gender")
    history_window = name_window.orderBy("birth_year")
    year = col("birth_year")
    return (
        sum_births_by(filter_male_female(national), *CELL_KEYS)
        .withColumns(
            {
                "half_reached": 2 * F.sum("births").over(history_window)
                >= F.sum("births").over(name_window),
                "opens_run": lag_by_period(
                    "births", "birth_year", history_window
                ).isNull(),
            }
        )
        .withColumn(
            "run", year - F.max(when(col("opens_run"), year)).over(history_window) + 1
        )
        .groupBy("first_name", "gender")
        .agg(
            F.sum("births").alias("total_births"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            max_by(year, struct("births", -year)).alias("peak_year"),
            F.max("births").alias("peak_births"),
            F.min(when(col("half_reached"), year)).alias("median_year"),
            F.max("run").alias("longest_run"),
        )
    )


def compute_turnover(national: DataFrame) -> DataFrame:
    """Count new, continuing, returning and dropped names per year and gender."""
    history_window = Window.partitionBy("first_name", "gender").orderBy("birth_year")
    gender_window = Window.partitionBy("gender").orderBy("birth_year")
    previous_names_used = lag_by_period("names_used", "birth_year", gender_window)
    year_gap = col("pause")
    return (
        sum_births_by(filter_male_female(national), *CELL_KEYS)
        .withColumn("pause", col("birth_year") - lag("birth_year").over(history_window))
        .groupBy(*COHORT_KEYS)
        .agg(
            count("*").alias("names_used"),
            count_if(year_gap.isNull()).alias("new_names"),
            count_if(year_gap == 1).alias("continuing_names"),
            count_if(year_gap > 1).alias("returning_names"),
            total("births", year_gap.isNull()).alias("new_births"),
        )
        .select(
            *COHORT_KEYS,
            "names_used",
            "new_names",
            "continuing_names",
            "returning_names",
            (zero_if_null(previous_names_used) - col("continuing_names")).alias(
                "dropped_names"
            ),
            "new_births",
        )
    )


def compute_concentration(national: DataFrame) -> DataFrame:
    """Compute top-ten share, names needed for half of all births, and entropy per year and gender.

    Names are bucketed by birth count instead of ranked individually. Fewer than sqrt(2n) distinct
    positive integers can sum to n, so a year has few buckets regardless of its name cardinality.
    """
    cohort_window = Window.partitionBy(*COHORT_KEYS)
    preceding_window = cohort_window.orderBy(desc("births")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    births = col("births")
    name_count = col("names")
    all_births = col("all_births")
    names_above = col("names_above")
    births_above = col("births_above")

    top_name_count = greatest(least(name_count, TOP_NAMES - names_above), lit(0))
    doubled_shortfall = all_births - 2 * births_above
    names_needed = call_function("div", doubled_shortfall + 2 * births - 1, 2 * births)
    return (
        sum_births_by(filter_male_female(national), *CELL_KEYS)
        .groupBy(*COHORT_KEYS, "births")
        .agg(count("*").alias("names"))
        .withColumns(
            {
                "names_above": zero_if_null(F.sum(name_count).over(preceding_window)),
                "births_above": zero_if_null(
                    F.sum(name_count * births).over(preceding_window)
                ),
                "all_births": F.sum(name_count * births).over(cohort_window),
            }
        )
        .groupBy(*COHORT_KEYS)
        .agg(
            F.sum(name_count).alias("names_used"),
            (F.sum(top_name_count * births) / F.max(all_births)).alias("top_ten_share"),
            F.max(when(doubled_shortfall > 0, names_above + names_needed)).alias(
                "names_for_half"
            ),
            F.sum(name_count * births / all_births * log2(all_births / births)).alias(
                "entropy_bits"
            ),
        )
    )


def compute_gender_balance(national: DataFrame) -> DataFrame:
    """Find each decade's unisex names, with their current and previous-decade female share."""
    decade_window = Window.partitionBy("first_name").orderBy("decade_start")
    gender = col("gender")
    return (
        filter_male_female(national)
        .groupBy("first_name", decade_start().alias("decade_start"))
        .agg(
            total("births", gender == "F").alias("female_births"),
            total("births", gender == "M").alias("male_births"),
        )
        .withColumn(
            "female_share", expr("female_births / (female_births + male_births)")
        )
        .withColumn(
            "previous_share",
            lag_by_period("female_share", "decade_start", decade_window, step=10),
        )
        .where("female_births > 0 AND male_births > 0")
    )


def rising_falling_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers per year and gender."""
    return find_top_movers(read_table(spark, data_dir, NATIONAL_NAMES))


def name_life_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years in which each name first appeared, peaked and last appeared."""
    return compute_life_cycles(read_table(spark, data_dir, NATIONAL_NAMES))


def name_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of names entering and leaving use each year."""
    return compute_turnover(read_table(spark, data_dir, NATIONAL_NAMES))


def name_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name concentration metrics per year and gender."""
    return compute_concentration(read_table(spark, data_dir, NATIONAL_NAMES))


def unisex_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names given to both genders in each decade."""
    return compute_gender_balance(read_table(spark, data_dir, NATIONAL_NAMES))
