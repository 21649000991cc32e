"""End-to-end pipelines that load raw tables or the publisher's files into the star schema.

Every step skips completed work, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, when

from starmart.concurrency import run_concurrently
from starmart.functions.measures import total
from starmart.functions.rules import fails, is_valid_name, is_valid_year
from starmart.operators.joins import lookup_join
from starmart.plans.landing import FAILURE_STATUSES, refresh_landing
from starmart.plans.national_load import append_top_ups
from starmart.plans.origins import mark_origins
from starmart.plans.staging import SKIPPED_FILES, stage, stage_files, staging_scope
from starmart.plans.state_load import LoadGuard, load_staged_rows, year_guard
from starmart.plans.warehouse import Warehouse, initialize_warehouse
from starmart.progress import step
from starmart.quality.audit import require_resolved_ids
from starmart.quality.validation import validate_sources
from starmart.schemas import (
    FACTS,
    NAMES,
    NATIONAL_NAMES,
    ORIGIN_NAMES,
    RAW_NATIONAL,
    RAW_ORIGINS,
    RAW_STATE,
    STAGING_TABLES,
    STATE_LIST,
    STATE_NAMES,
)
from starmart.seeds import ANONYMIZED_STATE_ID
from starmart.sources.delivery import read_delivery
from starmart.sources.landing_folder import LandingFolder
from starmart.sources.layouts import ALL_LAYOUTS, ORIGIN_FILES
from starmart.sources.scratch import new_folder
from starmart.sources.tables import read_as_stored, read_table
from starmart.star import Star

# The star schema doesn't use source row numbers, so `row_id` is optional when loading.
LOAD_LAYOUTS = tuple(layout.not_needing("row_id") for layout in ALL_LAYOUTS)


class DeliveryError(RuntimeError):
    """Raised when a delivery contains invalid or unreadable files or rows."""


class RawTables(NamedTuple):
    state: DataFrame
    national: DataFrame
    origins: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RawTables:
        tables = (STATE_NAMES, NATIONAL_NAMES, ORIGIN_NAMES)
        return cls(*(read_as_stored(spark, data_dir, table) for table in tables))


# Caller-supplied pre-load hook. It may transform the raw tables, or validate them and raise.
PrepareTablesFn = Callable[[RawTables], RawTables]


def require_valid(raw_tables: RawTables, states: DataFrame) -> RawTables:
    """Raise `DeliveryError` unless both sources pass all validation rules. For use in `prepare`."""
    passed, findings_df = validate_sources(
        raw_tables.state, raw_tables.national, states
    )
    if not passed:
        raise DeliveryError(
            f"{findings_df.where('NOT passed').count()} input rules are violated"
        )
    return raw_tables


class LoadPaths(NamedTuple):
    """Paths to the publisher's delivery, the landing zone and the warehouse.

    `landing` and `warehouse` default to new scratch directories.
    """

    delivery: str
    landing: str | None = None
    warehouse: str | None = None


def _stage_tables(
    warehouse: Warehouse, raw_tables: RawTables, prepare: PrepareTablesFn | None
) -> None:
    raw_tables = prepare(raw_tables) if prepare else raw_tables
    writes = (
        partial(stage, warehouse, table, df)
        for table, df in zip(STAGING_TABLES, raw_tables)
    )
    with step(warehouse.spark, "stage the raw tables"):
        run_concurrently(warehouse.spark, *writes)


def _load_staged(
    warehouse: Warehouse, guard: LoadGuard, is_top_up: Column | None = None
) -> None:
    """Load the staged state, national and origin tables.

    State rows load first because they create the dimension members and their facts determine
    which top-ups are needed.
    """
    with step(warehouse.spark, "load the state rows"):
        load_staged_rows(warehouse, warehouse.read(RAW_STATE), guard)
    with step(warehouse.spark, "top up from the national rows"):
        valid_names_df = warehouse.read(NAMES).where(is_valid_name())
        append_top_ups(
            warehouse, warehouse.read(RAW_NATIONAL), valid_names_df, is_top_up
        )
    with step(warehouse.spark, "mark the origins"):
        mark_origins(warehouse, warehouse.read(RAW_ORIGINS))


def _is_from_national_source() -> Column:
    """Identify top-ups by `source`, falling back to `state_id` for facts loaded by other tools."""
    return coalesce(col("source") == "national", col("state_id") == ANONYMIZED_STATE_ID)


def refresh_warehouse(
    warehouse: Warehouse,
    raw_tables: RawTables,
    guard: LoadGuard = year_guard,
    prepare: PrepareTablesFn | None = None,
) -> None:
    """Prepare and stage the raw tables, load state, national and origin data, then clean up."""
    with staging_scope(warehouse):
        _stage_tables(warehouse, raw_tables, prepare)
        _load_staged(warehouse, guard)


def build_warehouse(
    warehouse: Warehouse,
    raw_tables: RawTables,
    states_df: DataFrame,
    prepare: PrepareTablesFn | None = None,
) -> None:
    """Create a warehouse, load the raw tables and check the fact table's referential integrity."""
    with staging_scope(warehouse):
        run_concurrently(
            warehouse.spark,
            lambda: initialize_warehouse(warehouse, states_df),
            lambda: _stage_tables(warehouse, raw_tables, prepare),
        )
        _load_staged(warehouse, year_guard, _is_from_national_source())
    with step(warehouse.spark, "check the facts' ids"):
        require_resolved_ids(warehouse.star())


def _require_no_bad_files(bad_files_df: DataFrame, reason: str) -> None:
    if count := bad_files_df.count():
        raise DeliveryError(
            f"{count} files {reason}, such as {bad_files_df.first().file_name}"
        )


def load_delivery(
    spark: SparkSession,
    paths: LoadPaths,
    guard: LoadGuard = year_guard,
    strict: bool = False,
    prepare: PrepareTablesFn | None = None,
) -> Warehouse:
    """Land, verify, stage and load a delivery, creating the warehouse if it does not exist.

    Files that fail their checksum are still loaded, while unusable archives are skipped; both are
    listed in the landing_report table. Records with an invalid name or year go to
    quarantine_records.

    With the year guard, a file skipped now cannot be backfilled once its years are loaded. With
    `strict`, any failed, unusable or incomplete file raises `DeliveryError` before any row is
    loaded. `prepare` receives the accepted records.
    """
    delivery = read_delivery(spark, paths.delivery)
    landing = LandingFolder(paths.landing or new_folder(spark, "landing"))
    warehouse = Warehouse(spark, paths.warehouse)
    with step(spark, "land the files"):
        report_df, _ = run_concurrently(
            spark,
            lambda: refresh_landing(
                warehouse, landing, delivery.files, delivery.manifest
            ),
            lambda: initialize_warehouse(warehouse, delivery.states),
        )
        if strict:
            _require_no_bad_files(
                report_df.where(col("status").isin(*FAILURE_STATUSES)),
                "did not land validly",
            )
    has_invalid_year = (col("source") != ORIGIN_FILES.source) & fails(is_valid_year())
    reject_reason = when(fails(is_valid_name()), "bad_name").when(
        has_invalid_year, "bad_year"
    )
    with staging_scope(warehouse):
        with step(spark, "stage the files"):
            files = landing.read_csv(report_df.where("status != 'bad_archive'"))
            stage_files(warehouse, files, LOAD_LAYOUTS, reject_reason)
            if strict:
                _require_no_bad_files(
                    warehouse.read(SKIPPED_FILES), "lack needed columns"
                )
        if prepare:
            _stage_tables(
                warehouse, RawTables(*map(warehouse.read, STAGING_TABLES)), prepare
            )
        _load_staged(warehouse, guard, _is_from_national_source())
    return warehouse


def facts_per_member(star: Star) -> DataFrame:
    """Return state and top-up fact counts and birth totals for each name dimension member."""
    is_top_up = _is_from_national_source()
    totals_df = star.facts.groupBy("name_id").agg(
        count_if(~is_top_up).alias("state_facts"),
        total("births", ~is_top_up).alias("state_births"),
        count_if(is_top_up).alias("topup_facts"),
        total("births", is_top_up).alias("topup_births"),
    )
    measure_columns = totals_df.columns[1:]
    members_df = star.names.join(totals_df, "name_id", "left").fillna(
        0, measure_columns
    )
    return members_df.select("first_name", "name_id", "origin", *measure_columns)


def warehouse_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh the `data_dir` warehouse from its raw tables and return all facts joined to names."""
    warehouse = Warehouse(spark, root).starting_from(data_dir)
    refresh_warehouse(warehouse, RawTables.read(spark, data_dir))
    return lookup_join(
        warehouse.read(FACTS), warehouse.read(NAMES), "name_id", "left"
    ).select(
        "fact_id",
        "first_name",
        "origin",
        "year_date",
        "gender_id",
        "state_id",
        "births",
    )


def warehouse_first_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build a new warehouse from the raw tables and return fact and birth totals per name."""
    warehouse = Warehouse(spark, root)
    build_warehouse(
        warehouse,
        RawTables.read(spark, data_dir),
        read_table(spark, data_dir, STATE_LIST),
    )
    return facts_per_member(warehouse.star())


def files_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Build a warehouse from the publisher's files and return its denormalized facts."""
    facts_df = load_delivery(spark, LoadPaths(data_dir, landing, root)).star().view()
    return facts_df.select(
        "first_name", "origin", "birth_year", "gender", "state_code", "births"
    )
