"""Completeness checks for births that a load would double-count, drop or miss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from starmart.functions.measures import zero_if_null, total
from starmart.functions.rules import (
    national_gender_id,
    is_valid_name,
    is_valid_year,
    year_of_date,
)
from starmart.operators.constraints import find_duplicate_keys
from starmart.operators.joins import lookup_join
from starmart.schemas import FACTS, NAMES, NATIONAL_NAMES, STATE_NAMES
from starmart.seeds import ANONYMIZED_STATE_ID
from starmart.sources.scratch import materialize
from starmart.sources.tables import union_sources, read_sources, read_tables


def find_resends(rows: DataFrame) -> DataFrame:
    """Return each duplicate row_id with its copy count, distinct versions and surplus births.

    Duplicate ids are found first, so that full rows are shuffled only for those ids.
    """
    duplicate_ids = materialize(find_duplicate_keys(rows, ["row_id"]).select("row_id"))
    copies = col("count")
    return (
        lookup_join(rows, duplicate_ids, "row_id", "left_semi")
        .groupBy(*rows.columns)
        .count()
        .groupBy("row_id")
        .agg(
            F.sum(copies).alias("copies"),
            count("*").alias("versions"),
            F.sum((copies - 1) * zero_if_null("births")).alias("surplus_births"),
        )
    )


def find_dropped_names(
    national: DataFrame, state: DataFrame, names: DataFrame
) -> DataFrame:
    """Find national names that never load, as only the state source feeds the name dimension."""
    known_names = names.select("first_name").union(
        state.where(is_valid_name()).select("first_name")
    )
    return (
        national.where("first_name IS NOT NULL")
        .groupBy("first_name")
        .agg(
            count("*").alias("row_count"),
            total("births").alias("lost_births"),
            F.min("birth_year").alias("first_year"),
            F.max("birth_year").alias("last_year"),
        )
        .join(known_names.distinct(), "first_name", "left_anti")
    )


def reconcile(facts: DataFrame, national: DataFrame) -> DataFrame:
    """Reconcile national births against loaded state and top-up births, per year and gender."""
    fact_type = when(col("state_id") == ANONYMIZED_STATE_ID, "topup").otherwise("state")
    loaded = facts.dropna(subset=["year_date", "gender_id"]).select(
        year_of_date().alias("birth_year"),
        "gender_id",
        fact_type.alias("kind"),
        "births",
    )
    published = national.where(is_valid_year()).select(
        "birth_year", national_gender_id(), lit("national"), "births"
    )
    return (
        loaded.union(published)
        .groupBy("birth_year", "gender_id")
        .agg(
            *(
                total("births", col("kind") == kind).alias(f"{kind}_births")
                for kind in ("national", "state", "topup")
            )
        )
        .withColumn(
            "missing_births", expr("national_births - state_births - topup_births")
        )
    )


def repeated_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate row ids in each source."""
    return union_sources(*map(find_resends, read_sources(spark, data_dir)))


def national_names_lost(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the names that the national loader drops, with their birth counts."""
    tables = read_tables(spark, data_dir, NATIONAL_NAMES, STATE_NAMES, NAMES, root=root)
    return find_dropped_names(*tables)


def warehouse_reconciliation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count the national births missing from the warehouse, per year and gender."""
    return reconcile(*read_tables(spark, data_dir, FACTS, NATIONAL_NAMES, root=root))
