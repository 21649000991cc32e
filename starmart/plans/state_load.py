"""Incrementally load state rows into the fact table, using a guard to skip already loaded data."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, some, when

from starmart.concurrency import run_concurrently
from starmart.functions.measures import total
from starmart.functions.rules import (
    fails,
    is_valid_name,
    is_valid_year,
    year_date,
    year_of_date,
)
from starmart.operators.joins import lookup_join, prefilter_by_keys
from starmart.operators.keys import with_static_id
from starmart.plans.staging import PrepareFn, stage
from starmart.plans.warehouse import Warehouse, member_ids
from starmart.plans.years import (
    birth_year_predicate,
    fact_year_start_predicate,
    get_source_years,
    get_loaded_years,
)
from starmart.schemas import FACTS, NAMES, RAW_STATE, STATE_NAMES
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.tables import read_as_stored, read_table
from starmart.star import Star

STATE_QUARANTINE = RAW_STATE.derive("quarantine_state_rows", problem="string")
# Natural key of a fact cell. Uses first_name rather than name_id, as a name may have several ids.
CELL_KEY = ["first_name", "year_date", "gender_id", "state_id"]

# Takes valid rows and the star schema, and returns the rows that still need loading.
LoadGuard = Callable[[DataFrame, Star], DataFrame]


class ValidatedRows(NamedTuple):
    """State rows with year_date, gender_id, state_id and `problem`, the first rejection reason."""

    rows: DataFrame

    @property
    def loadable(self) -> DataFrame:
        return self.rows.where("problem IS NULL").drop("problem")

    @property
    def refused(self) -> DataFrame:
        return self.rows.where("problem IS NOT NULL")


def validate_state_rows(
    rows: DataFrame, states: DataFrame, genders: DataFrame
) -> ValidatedRows:
    """Look up the static dimension keys for state rows and flag the invalid rows."""
    rejection_reason = (
        when(fails(is_valid_name()), "bad_name")
        .when(fails(is_valid_year()), "bad_year")
        .when(col("state_id").isNull(), "unknown_state")
        .when(col("gender_id").isNull(), "unknown_gender")
    )
    return ValidatedRows(
        rows.transform(with_static_id, states, "state_code", "state_id")
        .transform(with_static_id, genders, "gender", "gender_id")
        .withColumns({"year_date": year_date(), "problem": rejection_reason})
    )


def to_facts(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Convert valid rows to facts by looking up name_id and setting the source."""
    name_ids = member_ids(prefilter_by_keys(names, rows, "first_name"))
    return lookup_join(rows, name_ids, "first_name").withColumn("source", lit("state"))


def with_first_name(
    facts: DataFrame, names: DataFrame, how: str = "inner"
) -> DataFrame:
    return lookup_join(facts, names.select("name_id", "first_name"), "name_id", how)


def _years_with_facts(rows: DataFrame, star: Star) -> set[int]:
    """Return the years in `rows` that already have facts, scanning only those years' partitions."""
    return get_loaded_years(
        star.facts.where(fact_year_start_predicate(get_source_years(rows)))
    )


def year_guard(rows: DataFrame, star: Star) -> DataFrame:
    """Keep rows for years with no facts. This is cheap, but late-arriving rows are never loaded."""
    return rows.where(f"NOT {birth_year_predicate(_years_with_facts(rows, star))}")


def cell_guard(rows: DataFrame, star: Star) -> DataFrame:
    """Keep rows whose `CELL_KEY` has no fact, to backfill late arrivals and partly loaded years.

    The anti join is limited to years present in both the input and the fact table.
    """
    loaded_years = _years_with_facts(rows, star)
    facts = with_first_name(
        star.facts.where(fact_year_start_predicate(loaded_years)), star.names
    )
    late_rows = lookup_join(
        rows.where(birth_year_predicate(loaded_years)),
        facts.select(CELL_KEY).distinct(),
        CELL_KEY,
        "left_anti",
    )
    return rows.where(f"NOT {birth_year_predicate(loaded_years)}").unionByName(
        materialize(late_rows)
    )


def load_staged_rows(
    warehouse: Warehouse, rows: DataFrame, guard: LoadGuard = year_guard
) -> None:
    """Quarantine invalid rows, insert new names, then append the facts that pass the guard.

    Facts are appended atomically as the last step, so an interrupted load is safe to rerun.
    """
    star = warehouse.star()
    validated = validate_state_rows(rows, star.states, star.genders)
    with scratch_scope(warehouse.spark):
        pending, *_ = run_concurrently(
            warehouse.spark,
            lambda: guard(
                validated.loadable.select(*CELL_KEY, "birth_year", "births", "row_id"),
                star,
            ),
            lambda: warehouse.replace(STATE_QUARANTINE, validated.refused),
            lambda: warehouse.add_names(rows),
        )
        warehouse.append_facts(to_facts(pending, warehouse.read(NAMES)))


def load_state_rows(
    warehouse: Warehouse,
    rows: DataFrame,
    guard: LoadGuard = year_guard,
    prepare: PrepareFn | None = None,
) -> DataFrame:
    """Stage and load state rows, and return the appended facts with their names."""
    staged, previous_max_id = run_concurrently(
        warehouse.spark,
        lambda: stage(warehouse, RAW_STATE, rows, prepare),
        lambda: warehouse.last_id(FACTS),
    )
    load_staged_rows(warehouse, staged, guard)
    appended = with_first_name(
        warehouse.facts_after(previous_max_id), warehouse.read(NAMES)
    )
    return appended.select("fact_id", *CELL_KEY, "births")


def count_load_outcomes(rows: DataFrame, star: Star) -> DataFrame:
    """Count state rows by birth_year and expected outcome of a load using `year_guard`.

    `outcome` is the rejection reason for an invalid row, 'present' if its key already has a fact,
    'blocked' if only its year has facts, and 'to_load' otherwise. Rows and facts are unioned so
    that a single aggregation matches them.
    """
    loaded_years = get_loaded_years(star.facts)
    key_columns = ["birth_year", "first_name", "gender_id", "state_id"]
    facts = with_first_name(
        star.facts.where(fact_year_start_predicate(loaded_years)), star.names
    )
    facts = facts.withColumn("birth_year", year_of_date()).selectExpr(
        *key_columns, "true AS has_fact"
    )
    # Rejected rows need no match, so null out their names to reduce the number of groups.
    name_if_valid = when(col("problem").isNull(), col("first_name"))
    load_status = (
        when(col("has_fact"), "present")
        .when(expr(birth_year_predicate(loaded_years)), "blocked")
        .otherwise("to_load")
    )
    sums = [F.sum("row_count").alias("row_count"), total("births").alias("births")]
    return (
        validate_state_rows(rows, star.states, star.genders)
        .rows.withColumns({"first_name": name_if_valid, "row_count": lit(1)})
        .unionByName(facts, allowMissingColumns=True)
        .groupBy(*key_columns, "problem")
        .agg(*sums, some("has_fact").alias("has_fact"))
        .where("row_count > 0")
        .groupBy("birth_year", coalesce("problem", load_status).alias("outcome"))
        .agg(*sums)
    )


def state_fact_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load state rows for years missing from the warehouse, and return the new facts."""
    rows = read_as_stored(spark, data_dir, STATE_NAMES)
    return load_state_rows(
        Warehouse(spark, root).starting_from(data_dir), rows, year_guard
    )


def state_fact_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill state rows whose key is missing from the warehouse, and return the new facts."""
    rows = read_as_stored(spark, data_dir, STATE_NAMES)
    return load_state_rows(
        Warehouse(spark, root).starting_from(data_dir), rows, cell_guard
    )


def state_load_accounting(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count the pending, rejected, already loaded and late-arriving state rows per year."""
    star = Star.read(spark, data_dir, root)
    return count_load_outcomes(read_table(spark, data_dir, STATE_NAMES), star)
