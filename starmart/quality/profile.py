"""Profile the two raw sources without filtering out invalid rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, when

from starmart.functions.measures import zero_if_null, total
from starmart.functions.rules import fails
from starmart.seeds import GENDER_DOMAIN
from starmart.sources.tables import union_sources, read_sources


def summarize(rows: DataFrame) -> DataFrame:
    """Return one row with the row count, year range, number of gender codes and total births."""
    return rows.agg(
        count("*").alias("row_count"),
        F.min("birth_year").alias("first_year"),
        F.max("birth_year").alias("last_year"),
        countDistinct("gender").alias("gender_codes"),
        total("births").alias("total_births"),
    )


def count_nulls(rows: DataFrame) -> DataFrame:
    """Compute null_count and row_count for each column in a single pass."""
    counts = rows.agg(
        count("*").alias("row_count"),
        *(count(column).alias(column) for column in rows.columns),
    )
    return counts.unpivot(
        "row_count", rows.columns, "column_name", "filled"
    ).selectExpr("column_name", "row_count - filled AS null_count", "row_count")


def count_genders(rows: DataFrame) -> DataFrame:
    """Count rows per gender value, including null, and flag whether each value is in the domain."""
    counts = rows.groupBy("gender").agg(count("*").alias("row_count"))
    return counts.withColumn("in_domain", ~fails(col("gender").isin(*GENDER_DOMAIN)))


def compare_yearly_totals(state: DataFrame, national: DataFrame) -> DataFrame:
    """Return both sources' yearly births and their difference; null if a source lacks the year."""

    def sum_births(source: str) -> Column:
        return F.sum(when(col("source") == source, zero_if_null("births"))).alias(
            f"{source}_births"
        )

    return (
        union_sources(state, national)
        .where("birth_year IS NOT NULL")
        .groupBy("birth_year")
        .agg(sum_births("state"), sum_births("national"))
        .withColumn("gap", col("national_births") - col("state_births"))
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, year range, number of gender codes and total births of each source."""
    return union_sources(*map(summarize, read_sources(spark, data_dir)))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of each source."""
    return union_sources(*map(count_nulls, read_sources(spark, data_dir)))


def gender_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of gender codes in each source."""
    return union_sources(*map(count_genders, read_sources(spark, data_dir)))


def yearly_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly birth totals between the state and national sources."""
    return compare_yearly_totals(*read_sources(spark, data_dir))
