"""Load national counts, assigning births that no state accounts for to the anonymized state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit, when

from starmart.concurrency import run_concurrently
from starmart.functions.measures import total
from starmart.functions.rules import fails, national_gender_id, is_valid_year, year_date
from starmart.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    reusable_lookup_join,
)
from starmart.operators.sizing import materialize_for_size_stats
from starmart.plans.staging import PrepareFn, stage
from starmart.plans.warehouse import Warehouse, member_ids
from starmart.plans.years import fact_year_start_predicate, get_source_years
from starmart.schemas import FACTS, NAMES, NATIONAL_NAMES, RAW_NATIONAL
from starmart.seeds import ANONYMIZED_STATE_ID
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.tables import read_as_stored, read_table

NATIONAL_QUARANTINE = RAW_NATIONAL.derive("quarantine_national_rows", problem="string")
CELL_KEY = ["name_id", "year_date", "gender_id"]


def _sum_national_births(rows: DataFrame) -> DataFrame:
    """Sum births per cell for rows with a name_id and a valid year; all-null cells sum to null."""
    group_columns = [
        "name_id",
        year_date().alias("year_date"),
        national_gender_id().alias("gender_id"),
    ]
    valid_rows = rows.where(is_valid_year() & isnotnull("name_id"))
    return valid_rows.groupBy(group_columns).agg(F.sum("births").alias("births"))


def _read_facts_for_source_years(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    return warehouse.read(FACTS).where(
        fact_year_start_predicate(get_source_years(rows))
    )


def _with_anonymized_state(cells: DataFrame) -> DataFrame:
    state_id = lit(ANONYMIZED_STATE_ID).cast("bigint")
    return cells.withColumns({"state_id": state_id, "source": lit("national")})


def _get_rejected_rows(rows: DataFrame) -> DataFrame:
    reject_reason = when(fails(is_valid_year()), "bad_year").when(
        isnull("name_id"), "no_member"
    )
    return rows.withColumn("problem", reject_reason).where("problem IS NOT NULL")


def append_top_ups(
    warehouse: Warehouse,
    rows: DataFrame,
    names: DataFrame,
    is_top_up: Column | None = None,
) -> None:
    """Append the national total for each cell of `names` that has neither a count nor a top-up.

    Existing top-ups are the facts matching `is_top_up` (by default, all anonymized-state facts),
    which makes the load idempotent. No dimension members are added; rows with no matching member
    or an invalid year are quarantined.
    """
    if is_top_up is None:
        is_top_up = col("state_id") == ANONYMIZED_STATE_ID

    def append_missing_cells(joined_rows: DataFrame) -> None:
        facts = _read_facts_for_source_years(warehouse, rows)
        covered_cells = (
            facts.where(isnotnull("births") | is_top_up).select(CELL_KEY).distinct()
        )
        missing_cells = _sum_national_births(joined_rows).join(
            covered_cells, CELL_KEY, "left_anti"
        )
        warehouse.append_facts(_with_anonymized_state(missing_cells))

    with scratch_scope(warehouse.spark):
        members = member_ids(prefilter_by_keys(names, rows, "first_name"))
        joined_rows = reusable_lookup_join(rows, members, "first_name", "left")
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(
                NATIONAL_QUARANTINE, _get_rejected_rows(joined_rows)
            ),
            lambda: append_missing_cells(joined_rows),
        )


def load_national_rows(
    warehouse: Warehouse, rows: DataFrame, prepare: PrepareFn | None = None
) -> DataFrame:
    """Stage national rows, append top-ups from them, and return the appended facts."""
    staged_rows, previous_max_id = run_concurrently(
        warehouse.spark,
        lambda: stage(warehouse, RAW_NATIONAL, rows, prepare),
        lambda: warehouse.last_id(FACTS),
    )
    append_top_ups(warehouse, staged_rows, warehouse.read(NAMES))
    return warehouse.facts_after(previous_max_id).select(
        *CELL_KEY, "state_id", "births", "fact_id"
    )


def _compute_cell_balances(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Return national_births, loaded_births and its topup_births subtotal for each national cell.

    Facts of members that share a name are rolled up to the lowest name_id. Duplicate names are
    rare, so facts are joined to the duplicate members only.
    """
    names = warehouse.read(NAMES)
    members = member_ids(names)
    duplicate_members = materialize_for_size_stats(
        lookup_join(
            names, members.withColumnRenamed("name_id", "lowest_id"), "first_name"
        )
        .where("name_id != lowest_id")
        .select("name_id", "lowest_id")
    )
    loaded_totals = (
        lookup_join(
            _read_facts_for_source_years(warehouse, rows),
            duplicate_members,
            "name_id",
            "left",
        )
        .groupBy(
            coalesce("lowest_id", "name_id").alias("name_id"), "year_date", "gender_id"
        )
        .agg(
            total("births").alias("loaded_births"),
            total("births", col("state_id") == ANONYMIZED_STATE_ID).alias(
                "topup_births"
            ),
        )
    )
    return (
        _sum_national_births(lookup_join(rows, members, "first_name"))
        .withColumnRenamed("births", "national_births")
        .join(loaded_totals, CELL_KEY, "left")
        .fillna(0, ["national_births", "loaded_births", "topup_births"])
    )


def _append_adjustments(warehouse: Warehouse, adjustments: DataFrame) -> DataFrame:
    adjustments = materialize(_with_anonymized_state(adjustments))
    warehouse.append_facts(adjustments)
    return adjustments.select(
        *CELL_KEY, "state_id", "national_births", "loaded_births", "births"
    )


def load_residuals(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Append each cell's residual: the national births in excess of its loaded total.

    Unlike a top-up, this also recovers the births in suppressed state cells. Returns the appended
    facts with their national_births and loaded_births.
    """
    residual = expr("national_births - loaded_births")
    adjustments = (
        _compute_cell_balances(warehouse, rows)
        .withColumn("births", residual)
        .where("births > 0")
    )
    return _append_adjustments(warehouse, adjustments)


def reverse_top_ups(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Offset top-ups with negative facts, up to each cell's excess over its national count.

    A top-up holds a cell's full national count. If state rows for the cell arrive later, or the
    count is revised down, the cell is overcounted. State facts are never reversed. Returns the
    appended facts with their national_births and loaded_births.
    """
    reversal = expr("greatest(national_births - loaded_births, -topup_births)")
    adjustments = (
        _compute_cell_balances(warehouse, rows)
        .withColumn("births", reversal)
        .where("births < 0")
    )
    return _append_adjustments(warehouse, adjustments)


def national_topup_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load national counts for the cells that have no count, and return the new facts."""
    warehouse = Warehouse(spark, root).starting_from(data_dir, NAMES, FACTS)
    return load_national_rows(
        warehouse, read_as_stored(spark, data_dir, NATIONAL_NAMES)
    )


def national_residual_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the national births that the facts don't account for, and return the new facts."""
    warehouse = Warehouse(spark, root).starting_from(data_dir, NAMES, FACTS)
    return load_residuals(warehouse, read_table(spark, data_dir, NATIONAL_NAMES))


def topup_reversal_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reverse the top-ups that put a cell above its national count, and return the new facts."""
    warehouse = Warehouse(spark, root).starting_from(data_dir, NAMES, FACTS)
    return reverse_top_ups(warehouse, read_table(spark, data_dir, NATIONAL_NAMES))
