"""Process a revised state release: diff it against the facts, upsert it, or reload whole years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from starmart.concurrency import run_concurrently
from starmart.functions.measures import zero_if_null, total
from starmart.functions.rules import is_valid_year
from starmart.operators.joins import lookup_join, reusable_lookup_join
from starmart.operators.sizing import broadcast_if_small
from starmart.plans.state_load import (
    CELL_KEY,
    to_facts,
    validate_state_rows,
    with_first_name,
)
from starmart.plans.warehouse import Warehouse
from starmart.plans.years import (
    birth_year_predicate,
    fact_year_start_predicate,
    fact_year_predicate,
    get_source_years,
)
from starmart.schemas import FACTS, NAMES, STATE_NAMES
from starmart.seeds import ANONYMIZED_STATE_ID
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_table
from starmart.star import Star

YEARLY_CELL_KEY = ["birth_year", "first_name", "gender_id", "state_id"]


def _filter_loadable_rows(rows: DataFrame, star: Star) -> DataFrame:
    return validate_state_rows(rows, star.states, star.genders).loadable


def _filter_to_release_scope(star: Star) -> Star:
    """Filter to the facts a state release covers: those with a date, a name and a real state."""
    return star.where(facts=isnotnull("year_date")).located().named()


def _union_facts_and_source(facts: DataFrame, rows: DataFrame) -> DataFrame:
    """Union facts and source rows so they can be compared in a single aggregation."""
    return facts.select(*YEARLY_CELL_KEY, "births", lit(False).alias("is_new")).union(
        rows.select(*YEARLY_CELL_KEY, "births", lit(True))
    )


def diff_release(rows: DataFrame, star: Star) -> DataFrame:
    """Return the cells a release has 'added', 'corrected' or 'withdrawn' in the loaded years."""
    scoped_star = _filter_to_release_scope(star)
    # Safe to broadcast: there are at most 9,000 valid years.
    years = (
        scoped_star.checked()
        .where("resolve")
        .select("birth_year")
        .distinct()
        .where(is_valid_year())
    )
    release = _filter_loadable_rows(rows, star).join(broadcast(years), "birth_year")
    is_new = col("is_new")
    old_births = col("old_births")
    new_births = col("new_births")
    change_kind = (
        when(old_births.isNull(), "added")
        .when(new_births.isNull(), "withdrawn")
        .otherwise("corrected")
    )
    return (
        _union_facts_and_source(scoped_star.view(), release)
        .groupBy(*YEARLY_CELL_KEY)
        .agg(
            F.sum(when(~is_new, zero_if_null("births"))).alias("old_births"),
            F.sum(when(is_new, zero_if_null("births"))).alias("new_births"),
        )
        .where(~old_births.eqNullSafe(new_births))
        .join(broadcast_if_small(star.genders), "gender_id")
        .join(broadcast_if_small(star.states), "state_id")
        .select(
            "first_name", "birth_year", "gender", "state_code", old_births, new_births
        )
        .withColumn("change_kind", change_kind)
    )


def _upsert_release_cells(
    facts: DataFrame, release: DataFrame, names: DataFrame
) -> DataFrame:
    """Upsert the release's cells into `facts`, which must include first_name, and add `outcome`."""
    null_bigint = lit(None).cast("bigint")
    cells = materialize(
        release.select(
            *CELL_KEY,
            zero_if_null("births").alias("births"),
            null_bigint.alias("fact_id"),
        )
        .union(facts.select(*CELL_KEY, null_bigint, "fact_id"))
        .groupBy(*CELL_KEY)
        .agg(F.sum("births").alias("new_births"), F.min("fact_id").alias("oldest_id"))
        .where("new_births IS NOT NULL")
    )
    outcome = (
        when(col("oldest_id").isNull(), "kept")
        .when(col("births") == col("new_births"), "unchanged")
        .otherwise("updated")
    )
    retained_facts = (
        lookup_join(facts, cells.where("oldest_id IS NOT NULL"), CELL_KEY, "left")
        .where("oldest_id IS NULL OR oldest_id = fact_id")
        .withColumns({"outcome": outcome, "births": coalesce("new_births", "births")})
    )
    inserted_facts = to_facts(cells.where("oldest_id IS NULL"), names).withColumns(
        {"outcome": lit("inserted"), "births": col("new_births")}
    )
    return retained_facts.unionByName(inserted_facts, allowMissingColumns=True).drop(
        "new_births", "oldest_id"
    )


def merge_release(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Upsert a release so that each of its cells has exactly one fact with the cell's total.

    The oldest fact in each cell is updated and the rest are deleted. Only the release's years are
    rewritten, in a single write. Returns all resulting facts, labeled 'unchanged', 'updated',
    'inserted', or 'kept' if their cell is not in the release.
    """
    star = warehouse.star()
    years, release, _ = run_concurrently(
        warehouse.spark,
        lambda: get_source_years(rows),
        lambda: _filter_loadable_rows(rows, star),
        lambda: warehouse.add_names(rows),
    )
    year_predicate = fact_year_start_predicate(years)
    names = star.names.select("name_id", "first_name")
    affected_facts = reusable_lookup_join(
        star.facts.where(year_predicate), names, "name_id", "left"
    )
    merged_facts = materialize(
        _upsert_release_cells(affected_facts, release, warehouse.read(NAMES))
    )
    warehouse.replace_where(FACTS, year_predicate, warehouse.laid_out(merged_facts))

    unaffected_facts = with_first_name(
        star.facts.where(f"({year_predicate}) IS NOT TRUE"), names, "left"
    )
    facts = merged_facts.unionByName(
        unaffected_facts.withColumn("outcome", lit("kept"))
    )
    return facts.select(
        col("fact_id").alias("old_fact_id"), *CELL_KEY, "births", "outcome"
    )


def _row_hash() -> Column:
    return xxhash64(*YEARLY_CELL_KEY, "births").cast("decimal(28, 0)")


def _compare_checksums(rows: DataFrame) -> DataFrame:
    """Return each year's provisional outcome, fact counts, and total births after a reload.

    A year's checksum is the sum of its 64-bit row hashes. It is order-independent and includes
    duplicates, so a mismatch proves that a year changed without shuffling its rows.
    """
    is_new, row_hash = col("is_new"), _row_hash()
    old_count = count_if(~is_new)
    new_count = count_if(is_new)
    checksums_match = F.sum(when(is_new, row_hash)) == F.sum(when(~is_new, row_hash))
    outcome = (
        when(old_count == 0, "new")
        .when(new_count == 0, "kept")
        .when((old_count == new_count) & checksums_match, "unchanged")
        .otherwise("replaced")
    )
    births = when(new_count > 0, total("births", is_new)).otherwise(total("births"))
    return rows.groupBy("birth_year").agg(
        outcome.alias("outcome"),
        old_count.alias("facts_before"),
        when(new_count > 0, new_count).otherwise(old_count).alias("facts_after"),
        births.alias("births_after"),
    )


def _compare_years(facts: DataFrame, release: DataFrame) -> DataFrame:
    """Compare facts and release rows as multisets per year, verifying checksum matches row by row."""
    rows = _union_facts_and_source(facts, release)
    year_outcomes = materialize(_compare_checksums(rows))
    count_diffs = (
        rows.where(
            birth_year_predicate(
                get_source_years(year_outcomes.where("outcome = 'unchanged'"))
            )
        )
        .groupBy(*YEARLY_CELL_KEY, "births")
        .agg(expr("sum(if(is_new, 1, -1)) AS surplus"))
    )
    mismatch_predicate = birth_year_predicate(
        get_source_years(count_diffs.where("surplus != 0"))
    )
    return year_outcomes.withColumn(
        "outcome", expr(f"if({mismatch_predicate}, 'replaced', outcome)")
    )


def reload_changed_years(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Replace the state facts for each year in which they differ from the release.

    Only those years are rewritten, in a single write; their other facts, such as top-ups, are
    preserved. Returns each year as 'new', 'replaced', 'unchanged' or 'kept' (not in the release),
    with its state fact counts before and after the reload.
    """
    star = warehouse.star()
    scoped_star = _filter_to_release_scope(star)
    release = _filter_loadable_rows(rows, star).where(
        col("state_id") != ANONYMIZED_STATE_ID
    )
    year_outcomes, _ = run_concurrently(
        warehouse.spark,
        lambda: _compare_years(scoped_star.view(), release),
        lambda: warehouse.add_names(rows),
    )
    if stale_years := get_source_years(
        year_outcomes.where("outcome IN ('new', 'replaced')")
    ):
        retained_facts = (
            scoped_star.where(facts=fact_year_predicate(stale_years))
            .checked()
            .where("NOT resolve")
        )
        new_facts = to_facts(
            release.where(birth_year_predicate(stale_years)), warehouse.read(NAMES)
        )
        replacement_facts = FACTS.conform(retained_facts).unionByName(
            new_facts, allowMissingColumns=True
        )
        warehouse.replace_where(
            FACTS,
            fact_year_predicate(stale_years),
            warehouse.laid_out(replacement_facts),
        )
    return year_outcomes


def release_diff(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return a cell-level diff of the state source against the years already loaded."""
    return diff_release(
        read_table(spark, data_dir, STATE_NAMES), Star.read(spark, data_dir, root)
    )


def fact_correction_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the state source into the fact table, and return each fact with its outcome."""
    rows = read_table(spark, data_dir, STATE_NAMES)
    return merge_release(Warehouse(spark, root).starting_from(data_dir), rows)


def changed_year_reload(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reload the years in which the state source differs, and return each year's outcome."""
    rows = read_table(spark, data_dir, STATE_NAMES)
    return reload_changed_years(Warehouse(spark, root).starting_from(data_dir), rows)
