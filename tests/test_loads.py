"""Tests for warehouse loads: stored data, idempotency and recovery from interruptions."""

from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmart.expected_sql import read_expected_sql
from starmart.marts.adhoc import run_sql
from starmart.marts.dashboard import DashboardFilters, select_births
from starmart.plans import (
    builds,
    corrections,
    names,
    national_load,
    origin_history,
    origins,
)
from starmart.plans.recovery import tidy_codes
from starmart.plans.repair import ORPHANED_FACTS, quarantine_orphans
from starmart.plans.state_load import (
    STATE_QUARANTINE,
    cell_guard,
    load_state_rows,
    year_guard,
)
from starmart.plans.warehouse import Warehouse, initialize_warehouse
from starmart.quality import validation
from starmart.quality.audit import IntegrityError, find_orphans, require_resolved_ids
from starmart.quality.volumes import compare_volumes
from starmart.schemas import (
    FACTS,
    NAMES,
    NATIONAL_NAMES,
    ORIGIN_NAMES,
    ORIGIN_UPDATES,
    RAW_STATE,
    STAGING_TABLES,
    STATE_LIST,
    STATE_NAMES,
    STATES,
    SchemaError,
)
from starmart.sources.tables import read_table
from starmart.star import Star
from tests.helpers import (
    Stopped,
    assert_same_rows,
    run_duckdb_query,
    create_dataframe,
    fail_first_task_attempts,
    stopping_at,
    read_table_rows,
    collect_tuples,
)


@pytest.fixture
def loaded(warehouse, awkward_dir):
    return warehouse.starting_from(awkward_dir)


@pytest.fixture(scope="module")
def raw(spark, awkward_dir):
    return builds.RawTables.read(spark, awkward_dir)


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def snapshot_warehouse(warehouse):
    return Counter(collect_tuples(warehouse.read(NAMES))), Counter(
        collect_tuples(warehouse.read(FACTS))
    )


def test_refresh_recovers_from_interruption_at_each_step_and_is_idempotent(
    loaded, raw, awkward_dir
):
    for table, occurrence in [
        (RAW_STATE, 1),
        (NAMES, 1),
        (FACTS, 1),
        (FACTS, 2),
        (NAMES, 2),
    ]:
        with stopping_at(table, occurrence), pytest.raises(Stopped):
            builds.refresh_warehouse(reopen_warehouse(loaded), raw)
    builds.refresh_warehouse(reopen_warehouse(loaded), raw)

    expected = run_duckdb_query(
        awkward_dir, read_expected_sql(builds.warehouse_refresh, "_without_ids")
    )
    facts_df = loaded.read(FACTS).join(loaded.read(NAMES), "name_id", "left")
    assert_same_rows(facts_df.select(*expected.column_names), expected)
    snapshot = snapshot_warehouse(loaded)
    assert set(read_table_rows(awkward_dir, FACTS.name)) <= {
        fact[:6] for fact in snapshot[1]
    }
    assert not any(map(loaded.exists, STAGING_TABLES))

    builds.refresh_warehouse(reopen_warehouse(loaded), raw)
    assert snapshot_warehouse(loaded) == snapshot


def test_restarted_initial_build_matches_uninterrupted_build(
    spark, warehouse, raw, awkward_dir
):
    state_list_df = read_table(spark, awkward_dir, STATE_LIST)
    with stopping_at(FACTS, 2), pytest.raises(Stopped):
        builds.build_warehouse(warehouse, raw, state_list_df)
    builds.build_warehouse(reopen_warehouse(warehouse), raw, state_list_df)

    reference_warehouse = Warehouse(spark)
    builds.build_warehouse(reference_warehouse, raw, state_list_df)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(reference_warehouse)
    assert not list(Path(reference_warehouse.root).glob("raw_*"))


def test_refresh_logs_failed_step(spark, loaded, raw, caplog):
    with caplog.at_level("INFO", "starmart.progress"), stopping_at(
        FACTS
    ), pytest.raises(Stopped):
        builds.refresh_warehouse(loaded, raw)
    assert "stage the raw tables: done" in caplog.text
    assert "load the state rows: failed" in caplog.text
    assert spark.sparkContext.getLocalProperty("spark.job.description") is None


def test_unresolved_ids_raise_integrity_error(spark, awkward_dir):
    with pytest.raises(IntegrityError):
        require_resolved_ids(Star.read(spark, awkward_dir))


@pytest.mark.parametrize("guard", [year_guard, cell_guard])
def test_state_load_quarantines_invalid_rows_and_is_idempotent(
    loaded, raw, guard, awkward_dir
):
    assert load_state_rows(loaded, raw.state, guard).count() > 0
    assert load_state_rows(reopen_warehouse(loaded), raw.state, guard).count() == 0
    assert loaded.read(RAW_STATE).count() == raw.state.count()
    invalid_rows_sql = """
        SELECT * FROM state_names
        WHERE (length(first_name) <= 255 AND birth_year BETWEEN 1000 AND 9999
               AND state_code IN (SELECT state_code FROM d_states)
               AND gender IN (SELECT gender FROM d_genders)) IS NOT TRUE
    """
    quarantined_df = loaded.read(STATE_QUARANTINE).select(*raw.state.columns)
    assert_same_rows(quarantined_df, run_duckdb_query(awkward_dir, invalid_rows_sql))


def test_prepare_hook_can_transform_rows_or_abort_before_staging(loaded, raw):
    def abort_load(df):
        raise ValueError("not today")

    with pytest.raises(ValueError, match="not today"):
        load_state_rows(loaded, raw.state, prepare=abort_load)
    assert not loaded.exists(RAW_STATE)
    appended_df = load_state_rows(
        loaded, raw.state, prepare=lambda df: df.where("birth_year = 1990")
    )
    assert collect_tuples(appended_df.select("year_date").distinct()) == [
        (date(1990, 1, 1),)
    ]


def test_new_members_get_stable_ids_without_reusing_orphaned_keys(
    loaded, raw, awkward_dir
):
    orphans = collect_tuples(find_orphans(loaded.star()))
    names.load_names(loaded, raw.state)
    snapshot = snapshot_warehouse(loaded)
    names.load_names(reopen_warehouse(loaded), raw.state)
    assert snapshot_warehouse(loaded) == snapshot
    assert set(read_table_rows(awkward_dir, NAMES.name)) < set(snapshot[0])
    assert_same_rows(find_orphans(loaded.star()), orphans)
    quarantined_rows = collect_tuples(loaded.read(names.NAME_QUARANTINE))
    assert {name and len(name) for name, _ in quarantined_rows} == {None, 256}


@pytest.mark.parametrize(
    "load",
    [
        national_load.load_national_rows,
        national_load.load_residuals,
        national_load.reverse_top_ups,
    ],
)
def test_national_loads_are_idempotent(loaded, raw, load):
    initial_count = loaded.read(FACTS).count()
    appended_count = load(loaded, raw.national).count()
    assert load(reopen_warehouse(loaded), raw.national).count() == 0
    assert loaded.read(FACTS).count() == initial_count + appended_count > initial_count


def test_top_up_reversal_offsets_late_arriving_state_rows(spark, warehouse):
    def create_state_df(*rows):
        return create_dataframe(spark, STATE_NAMES.columns, rows)

    def sum_female_births_by_state():
        facts_df = warehouse.star().view().where("gender = 'F'")
        return dict(collect_tuples(facts_df.groupBy("state_code").sum("births")))

    national_df = create_dataframe(
        spark, NATIONAL_NAMES.columns, [(1, "Bo", 2000, "F", 20)]
    )
    origins_df = create_dataframe(spark, ORIGIN_NAMES.columns, [])
    # This state list omits the anonymized state and contains a duplicate code.
    states_df = create_dataframe(
        spark, STATE_LIST.columns, [(7, "AF", "Aven"), (8, "AF", "Aven again")]
    )
    initial_tables = builds.RawTables(
        create_state_df((1, "Bo", 2000, "M", "AF", 9)), national_df, origins_df
    )
    builds.build_warehouse(warehouse, initial_tables, states_df)
    assert sum_female_births_by_state() == {"anonymized": 20}

    star = warehouse.star()
    normalize_codes = partial(tidy_codes, states=star.states, genders=star.genders)
    load_state_rows(
        warehouse,
        create_state_df((2, "Bo", 2000, "f", " af", 8)),
        cell_guard,
        normalize_codes,
    )
    assert sum_female_births_by_state() == {"anonymized": 20, "AF": 8}
    national_load.reverse_top_ups(warehouse, national_df)
    assert sum_female_births_by_state() == {"anonymized": 12, "AF": 8}


def test_compaction_preserves_rows(loaded, raw):
    load_state_rows(loaded, raw.state)
    snapshot = snapshot_warehouse(loaded)
    loaded.compact()
    assert snapshot_warehouse(reopen_warehouse(loaded)) == snapshot
    assert loaded.part_count(FACTS) == loaded.part_count(NAMES) == 1


def test_merge_release_is_idempotent(loaded, raw):
    outcomes = collect_tuples(corrections.merge_release(loaded, raw.state))
    snapshot = snapshot_warehouse(loaded)
    assert len({fact[0] for fact in snapshot[1]}) == len(outcomes)
    retained_facts = {(row[0], row[5]) for row in outcomes if row[0]}
    assert retained_facts <= {(fact[0], fact[5]) for fact in snapshot[1]}
    rerun_df = corrections.merge_release(reopen_warehouse(loaded), raw.state)
    assert_same_rows(rerun_df.select("outcome").distinct(), [("kept",), ("unchanged",)])
    assert snapshot_warehouse(loaded) == snapshot


def test_merge_rewrites_only_year_partitions_in_release(loaded, raw):
    other_years_filter = "year_date IS DISTINCT FROM DATE '1980-01-01'"
    other_facts = collect_tuples(loaded.read(FACTS).where(other_years_filter))
    outcomes_df = corrections.merge_release(
        loaded, raw.state.where("birth_year = 1980")
    )
    written_partitions = Path(loaded.root, FACTS.name).glob("*/year_date=*")
    assert [path.name for path in written_partitions] == ["year_date=1980-01-01"]
    assert_same_rows(loaded.read(FACTS).where(other_years_filter), other_facts)
    assert outcomes_df.count() == loaded.read(FACTS).count()


def test_reload_writes_only_changed_years_and_keeps_other_facts(loaded, raw):
    other_facts = collect_tuples(
        loaded.read(FACTS).where("state_id = 0 OR state_id IS NULL OR name_id IS NULL")
    )
    report_df = corrections.reload_changed_years(loaded, raw.state)
    outcomes = dict(collect_tuples(report_df.select("birth_year", "outcome")))
    assert set(outcomes.values()) == {"new", "replaced", "unchanged", "kept"}
    written_partitions = list(Path(loaded.root, FACTS.name).glob("*/year_date=*"))
    assert {int(path.name.split("=")[1][:4]) for path in written_partitions} == {
        year for year, outcome in outcomes.items() if outcome in ("new", "replaced")
    }
    facts = collect_tuples(loaded.read(FACTS))
    assert set(other_facts) <= set(facts) and len({fact[0] for fact in facts}) == len(
        facts
    )
    stored_df = loaded.star().dated().located().named().view()
    assert_same_rows(
        stored_df.groupBy("birth_year").agg(F.count("*"), F.sum("births")),
        report_df.select("birth_year", "facts_after", "births_after"),
    )

    rerun_df = corrections.reload_changed_years(reopen_warehouse(loaded), raw.state)
    assert_same_rows(rerun_df.select("outcome").distinct(), [("kept",), ("unchanged",)])
    assert (
        list(Path(loaded.root, FACTS.name).glob("*/year_date=*")) == written_partitions
    )


def test_interrupted_member_merge_creates_no_new_orphans(loaded):
    orphans = collect_tuples(find_orphans(loaded.star()))
    with stopping_at(NAMES), pytest.raises(Stopped):
        names.merge_members(loaded)
    assert_same_rows(find_orphans(loaded.star()), orphans)
    names.merge_members(reopen_warehouse(loaded))
    assert_same_rows(find_orphans(loaded.star()), orphans)
    assert (
        names.merge_members(reopen_warehouse(loaded))
        .where("name_id != survivor_id")
        .isEmpty()
    )


def test_interrupted_repair_quarantines_each_orphan_once_without_data_loss(loaded):
    original_facts = collect_tuples(loaded.read(FACTS))
    with stopping_at(FACTS), pytest.raises(Stopped):
        quarantine_orphans(loaded)
    assert not quarantine_orphans(reopen_warehouse(loaded)).isEmpty()
    assert quarantine_orphans(reopen_warehouse(loaded)).isEmpty()
    assert_same_rows(
        loaded.read(FACTS).union(loaded.read(ORPHANED_FACTS).drop("broken")),
        original_facts,
    )


def test_write_task_retries_do_not_duplicate_facts(shuffling_spark):
    warehouse = Warehouse(shuffling_spark)
    date_expr = "make_date(1990 + id % 9, 1, 1) AS year_date"
    id_exprs = ("id AS name_id", "0 AS gender_id", "0 AS state_id")
    facts_df = shuffling_spark.range(90_000).selectExpr(
        date_expr, *id_exprs, "5 AS births"
    )
    warehouse.append(FACTS, fail_first_task_attempts(warehouse.laid_out(facts_df)))
    count_exprs = ("count(*)", "count(DISTINCT name_id)", "count(DISTINCT fact_id)")
    assert collect_tuples(warehouse.read(FACTS).selectExpr(*count_exprs)) == [
        (90_000,) * 3
    ]


def test_volume_check_distinguishes_missing_halved_and_doubled_loads_from_noise(
    spark, awkward_dir
):
    volumes = {1: (200, 210), 2: (200, 100), 3: (200, 400), 4: (200, 0), 6: (2, 9)}
    rows = [
        (None, None, date(year, 1, 1), None, state_id)
        for state_id, counts in volumes.items()
        for year, count in enumerate(counts, 1999)
        for _ in range(count)
    ]
    star = Star.read(spark, awkward_dir)._replace(
        facts=create_dataframe(spark, FACTS.columns, rows)
    )
    assert dict(
        collect_tuples(compare_volumes(star).select("state_code", "finding"))
    ) == {
        "AF": "steady",
        "OG": "too_few",
        "LW": "too_many",
        "JF": "missing",
        "GG": "steady",
    }


def test_origin_list_load_requires_name_column_and_is_idempotent(loaded, raw):
    with pytest.raises(SchemaError, match="first_name"):
        origins.load_origin_list(loaded, raw.origins.select("meaning"))
    assert not origins.load_origin_list(loaded, raw.origins).where("changed").isEmpty()
    assert (
        origins.load_origin_list(reopen_warehouse(loaded), raw.origins)
        .where("changed")
        .isEmpty()
    )


def test_history_is_independent_of_update_batching(spark, warehouse, awkward_dir):
    updates_df = read_table(spark, awkward_dir, ORIGIN_UPDATES)
    origin_history.merge_into_history(warehouse, updates_df.where("update_id > 100"))
    late_updates_df = updates_df.where("update_id <= 120 AND update_id > 3")
    with stopping_at(origin_history.ORIGIN_HISTORY), pytest.raises(Stopped):
        origin_history.merge_into_history(warehouse, late_updates_df)
    origin_history.merge_into_history(reopen_warehouse(warehouse), late_updates_df)
    history_df = origin_history.merge_into_history(
        warehouse, updates_df.where("update_id <= 3")
    )
    assert_same_rows(
        history_df,
        run_duckdb_query(awkward_dir, read_expected_sql(origin_history.origin_history)),
    )


def test_initialize_warehouse_defaults_to_us_states_and_is_idempotent(warehouse):
    initialize_warehouse(warehouse)
    states = sorted(collect_tuples(warehouse.read(STATES)))
    assert len(states) == 52
    assert (states[0][1], states[51][1]) == ("anonymized", "WY")
    assert states[32] == (32, "NJ", "New Jersey")
    assert collect_tuples(
        initialize_warehouse(reopen_warehouse(warehouse)).select("outcome").distinct()
    ) == [("unchanged",)]


def test_validation_checks_schema_first_and_reports_pass_or_fail(loaded, raw):
    states_df = loaded.read(STATES)
    wrong_type_df = raw.state.withColumn("births", lit("7"))
    with pytest.raises(SchemaError, match="births should be bigint but is string"):
        validation.validate_sources(wrong_type_df, raw.national, states_df)
    assert not validation.validate_sources(raw.state, raw.national, states_df).passed

    for _ in range(2):
        quarantined_df = validation.split_sources(
            loaded, raw.state, raw.national, states_df
        )
    accepted_dfs = [
        loaded.read(validation.ACCEPTED_STATE),
        loaded.read(validation.ACCEPTED_NATIONAL),
    ]
    assert validation.validate_sources(*accepted_dfs, states_df).passed
    for source, valid_df, source_df in zip(("state", "national"), accepted_dfs, raw):
        invalid_df = quarantined_df.where(col("source") == source).select(
            *source_df.columns
        )
        assert_same_rows(valid_df.union(invalid_df), source_df)


def test_sql_entry_point(spark, small_dir):
    run = partial(run_sql, spark, Star.read(spark, small_dir).by_name())
    empty_df = run("SELECT first_name FROM d_names WHERE name_id = :id", {"id": -1})
    assert empty_df.columns == ["first_name"] and empty_df.isEmpty()
    statement = "CREATE OR REPLACE TEMP VIEW codes AS SELECT gender FROM d_genders"
    assert run(statement).isEmpty()
    assert run("SELECT * FROM codes").count() == 3
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        run("SELECT no_such_column FROM d_names")
    with pytest.raises(Exception, match="UNSUPPORTED_INSERT"):
        run("INSERT INTO d_genders VALUES (3, 'x')")


def test_each_dashboard_filter_is_optional(spark, awkward_dir):
    star = Star.read(spark, awkward_dir)
    unfiltered_rows = collect_tuples(select_births(star, DashboardFilters()))
    assert_same_rows(
        select_births(star, DashboardFilters(genders=["F"], years=(1980, 1982))),
        [row for row in unfiltered_rows if row[2] == "F" and 1980 <= row[3] <= 1982],
    )
    assert None in {row[1] for row in unfiltered_rows}
    assert select_births(star, DashboardFilters(state_codes=[])).isEmpty()
