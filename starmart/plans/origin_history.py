"""Track origins as a slowly changing dimension (SCD Type 2), and aggregate births against it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    last,
    lit,
    max_by,
    struct,
    when,
)

from starmart.functions.measures import total
from starmart.functions.rules import year_of_date
from starmart.operators.joins import lookup_join
from starmart.operators.sequences import split_into_segments, with_lag_and_lead
from starmart.schemas import FACTS, NAMES, ORIGIN_UPDATES, Table
from starmart.seeds import UNKNOWN_ORIGIN
from starmart.sources.scratch import scratch_scope
from starmart.sources.store import Store
from starmart.sources.tables import read_table, read_tables

ORIGIN_STATEMENTS = ORIGIN_UPDATES.derive("origin_statements")
ORIGIN_HISTORY = Table(
    "origin_history",
    {
        "first_name": "string",
        "version_no": "bigint",
        "origin": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
)


def is_valid_statement() -> Column:
    """Return a predicate for feed rows with a non-null first_name, origin and valid_from."""
    return expr(
        "first_name IS NOT NULL AND origin IS NOT NULL AND valid_from IS NOT NULL"
    )


def build_origin_versions(updates: DataFrame) -> DataFrame:
    """Build contiguous validity periods per name, starting a new version when its origin changes.

    Among updates with the same valid_from, the highest update_id takes precedence.
    """
    deduped_updates = updates.groupBy("first_name", "valid_from").agg(
        max_by("origin", "update_id").alias("origin")
    )
    timeline = split_into_segments(deduped_updates, "first_name", "valid_from")
    changes = (
        with_lag_and_lead(timeline, "first_name", "valid_from", "origin")
        .where("origin IS DISTINCT FROM previous")
        .select(*timeline.columns)
    )
    return with_lag_and_lead(
        changes, "first_name", "valid_from", "valid_from"
    ).selectExpr(
        "first_name",
        "position AS version_no",
        "origin",
        "valid_from",
        "next AS valid_to",
        "next IS NULL AS is_current",
    )


def merge_into_history(store: Store, updates: DataFrame) -> DataFrame:
    """Merge a batch of updates into the stored history, and return the history.

    A late-arriving update can split a period and turn previously redundant updates into versions.
    All valid updates are therefore retained and used to rebuild each name in the batch. The merge
    is idempotent, so a batch can be replayed after an interrupted run.
    """
    store.create(ORIGIN_STATEMENTS, ORIGIN_HISTORY)
    valid_updates = updates.where(is_valid_statement())
    existing_ids = store.read(ORIGIN_STATEMENTS).select("update_id")
    store.append(
        ORIGIN_STATEMENTS,
        valid_updates.distinct().join(existing_ids, "update_id", "left_anti"),
    )

    affected_names = valid_updates.select("first_name").distinct()
    stored_updates = lookup_join(
        store.read(ORIGIN_STATEMENTS), affected_names, "first_name", "left_semi"
    )
    with scratch_scope(store.spark):
        store.replace_keys(
            ORIGIN_HISTORY, affected_names, build_origin_versions(stored_updates)
        )
    store.merge_recent(ORIGIN_HISTORY)
    return store.read(ORIGIN_HISTORY)


def aggregate_births_by_historical_origin(
    facts: DataFrame, names: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count facts and sum births by birth_year and the name's origin at the start of that year.

    This is an as-of join. Both sides are reduced to one row per name and day, which caps a name's
    rows at the number of days, and merged into one timeline where origins are forward-filled.
    """
    fact_totals = (
        facts.where("year_date IS NOT NULL")
        .groupBy("name_id", "year_date")
        .agg(count("*").alias("facts"), F.sum("births").alias("births"))
        .join(names.select("name_id", "first_name"), "name_id")
        .drop("name_id")
    )
    # An update that starts after midnight takes effect at the start of the next day.
    update_date = col("valid_from").cast("date")
    effective_date = when(
        col("valid_from") == update_date.cast("timestamp_ntz"), update_date
    ).otherwise(update_date + 1)
    valid_updates = updates.where(is_valid_statement()).select(
        "first_name",
        effective_date.alias("year_date"),
        struct("valid_from", "update_id", "origin").alias("statement"),
    )
    timeline = (
        fact_totals.unionByName(valid_updates, allowMissingColumns=True)
        .groupBy("first_name", "year_date")
        .agg(
            F.sum("facts").alias("facts"),
            F.sum("births").alias("births"),
            F.max("statement")["origin"].alias("stated"),
        )
    )
    running_window = Window.partitionBy("first_name").orderBy("year_date")
    origin = coalesce(
        last("stated", ignorenulls=True).over(running_window), lit(UNKNOWN_ORIGIN)
    )
    return (
        timeline.withColumn("origin", origin)
        .where("facts IS NOT NULL")
        .groupBy(year_of_date().alias("birth_year"), "origin")
        .agg(F.sum("facts").alias("facts"), total("births").alias("births"))
    )


def origin_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the origin history from the update feed, with one row per name and validity period."""
    return merge_into_history(
        Store(spark, root), read_table(spark, data_dir, ORIGIN_UPDATES)
    )


def births_by_origin_as_of(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return yearly births by each name's origin as of the start of the year."""
    tables = read_tables(spark, data_dir, FACTS, NAMES, ORIGIN_UPDATES, root=root)
    return aggregate_births_by_historical_origin(*tables)
