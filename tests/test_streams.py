"""Tests that streaming output is unaffected by micro-batch boundaries and mid-batch failures."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starmart import schemas
from starmart.expected_sql import read_expected_sql
from starmart.plans import builds, state_load
from starmart.plans.warehouse import Warehouse
from starmart.sources.tables import read_table, read_tables, stream_table, table_path
from starmart.streaming import files, loads, sinks, totals
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    run_duckdb_query,
    stopping_at,
    collect_tuples,
)


@pytest.fixture
def deliver(spark, warehouse, awkward_dir, tmp_path, monkeypatch):
    """Stream each table's files one at a time in reverse order, restarting the query per file.

    A failure is injected into the second run just before it commits the `stop_at` table.
    """
    monkeypatch.setattr(sinks, "MAX_PARTS", 2)
    monkeypatch.setattr("starmart.sources.store.MAX_PARTS", 2)
    landing_dir = str(tmp_path / "inbox")

    def run_stream(start_stream, *tables, stop_at):
        def resume_stream():
            streams = [stream_table(spark, landing_dir, table) for table in tables]
            start_stream(Warehouse(spark, warehouse.root), *streams).awaitTermination()

        source_files = []
        for table in tables:
            Path(table_path(landing_dir, table)).mkdir(parents=True)
            source_files += sorted(
                Path(table_path(awkward_dir, table)).iterdir(), reverse=True
            )
        for index, file in enumerate(source_files):
            shutil.copy(file, Path(landing_dir, file.parent.name))
            if index == 1:
                with stopping_at(stop_at), pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    resume_stream()
            else:
                resume_stream()

    return run_stream


def test_state_totals(spark, warehouse, awkward_dir, deliver):
    dimensions = read_tables(spark, awkward_dir, schemas.STATES, schemas.GENDERS)
    deliver(
        lambda store, facts_df: totals.start_state_totals_stream(
            store, facts_df, *dimensions
        ),
        schemas.FACTS,
        stop_at=totals.STATE_TOTALS,
    )
    expected = run_duckdb_query(
        awkward_dir, read_expected_sql(totals.stream_state_totals)
    )
    assert_same_rows(warehouse.read(totals.STATE_TOTALS), expected)


def test_top_names(warehouse, awkward_dir, deliver):
    deliver(totals.follow_top_names, schemas.STATE_NAMES, stop_at=totals.TOP_NAMES)
    expected = run_duckdb_query(awkward_dir, read_expected_sql(totals.stream_top_names))
    assert_same_rows(warehouse.read(totals.TOP_NAMES), expected)


def test_source_gaps(warehouse, awkward_dir, deliver):
    sources = (schemas.STATE_NAMES, schemas.NATIONAL_NAMES)
    deliver(totals.follow_source_gaps, *sources, stop_at=totals.SOURCE_GAPS.stored)
    expected = run_duckdb_query(
        awkward_dir, read_expected_sql(totals.stream_source_gaps)
    )
    assert_same_rows(totals.SOURCE_GAPS.read(warehouse), expected)


def test_state_fact_load(warehouse, awkward_dir, deliver):
    for table in (schemas.NAMES, schemas.STATES, schemas.GENDERS):
        warehouse.adopt(table, table_path(awkward_dir, table))
    deliver(loads.follow_state_rows, schemas.STATE_NAMES, stop_at=schemas.FACTS)

    expected = run_duckdb_query(
        awkward_dir, read_expected_sql(loads.stream_state_fact_load, "_without_ids")
    )
    facts_df = warehouse.read(schemas.FACTS).join(
        warehouse.read(schemas.NAMES), "name_id"
    )
    assert_same_rows(facts_df.select(*expected.column_names), expected)
    assert facts_df.select("fact_id").distinct().count() == len(expected)
    distinct_input = run_duckdb_query(awkward_dir, "SELECT DISTINCT * FROM state_names")
    assert warehouse.read(loads.STREAM_QUARANTINE).count() == len(distinct_input) - len(
        expected
    )


def test_origin_upsert(warehouse, awkward_dir, deliver):
    warehouse.adopt(schemas.NAMES, table_path(awkward_dir, schemas.NAMES))
    latest_updates = loads.LATEST_STATEMENTS
    deliver(
        loads.follow_origin_statements,
        schemas.ORIGIN_UPDATES,
        stop_at=latest_updates.stored,
    )

    expected = run_duckdb_query(
        awkward_dir, read_expected_sql(loads.stream_origin_upsert, "_without_ids")
    )
    expected = expected.drop_columns("is_new")
    names_df = warehouse.read(schemas.NAMES).join(
        latest_updates.read(warehouse), "first_name", "left"
    )
    assert_same_rows(names_df.select(*expected.column_names), expected)
    assert names_df.select("name_id").distinct().count() == len(expected)
    ignored_sql = """
        SELECT * FROM origin_updates
        WHERE (length(first_name) <= 255) IS NOT TRUE OR origin IS NULL OR valid_from IS NULL
    """
    assert_same_rows(
        warehouse.read(loads.IGNORED_STATEMENTS),
        run_duckdb_query(awkward_dir, ignored_sql),
    )


def test_state_file_ingestion(warehouse, awkward_dir, deliver):
    staging_table = files.streaming_table(schemas.RAW_STATE)
    deliver(files.follow_state_files, schemas.LANDED_FILES, stop_at=staging_table)
    builds.warehouse_refresh(warehouse.spark, awkward_dir, warehouse.root)
    assert_same_rows(
        warehouse.read(files.INGESTED_TOTALS), by_hand.stream_file_ingest(awkward_dir)
    )
    records = by_hand.stage_count_files(awkward_dir)
    expected = [(*row[2:], row[1]) for row in records if row[0] == "state"]
    assert_same_rows(warehouse.read(staging_table), expected)


def test_checksum_verification(spark, warehouse, awkward_dir, deliver):
    manifest_df = read_table(spark, awkward_dir, schemas.MANIFEST_LINES)
    deliver(
        lambda store, landed_df: files.start_checksum_stream(
            store, landed_df, manifest_df
        ),
        schemas.LANDED_FILES,
        stop_at=files.DAILY_ARRIVALS,
    )
    expected = run_duckdb_query(
        awkward_dir, read_expected_sql(files.stream_file_verification)
    )
    assert_same_rows(warehouse.read(files.DAILY_ARRIVALS), expected)
    stale_files = collect_tuples(warehouse.read(files.STALE_FILES))
    assert (
        len(set(stale_files))
        == len(stale_files)
        == sum(expected["stale_files"].to_pylist())
    )


def test_origin_upsert_is_idempotent_on_restart(spark, warehouse, awkward_dir):
    first_result, second_result = (
        collect_tuples(loads.stream_origin_upsert(spark, awkward_dir, warehouse.root))
        for _ in range(2)
    )
    assert any(is_new for *_, is_new in first_result)
    assert_same_rows(second_result, first_result)


def test_state_totals_reflect_new_loads_and_ignore_compaction(
    spark, warehouse, small_dir
):
    def run_totals_stream():
        totals_df = totals.stream_state_totals(spark, small_dir, warehouse.root)
        return collect_tuples(totals_df.groupBy("birth_year").sum("facts"))

    initial_totals = run_totals_stream()
    state_load.state_fact_load(spark, small_dir, warehouse.root)
    star = warehouse.star().dated()
    facts_df = star.facts.join(star.states, "state_id").join(star.genders, "gender_id")
    expected = collect_tuples(
        facts_df.selectExpr("year(year_date) AS year").groupBy("year").count()
    )
    assert len(expected) > len(initial_totals)
    assert_same_rows(run_totals_stream(), expected)
    warehouse.compact()
    assert_same_rows(run_totals_stream(), expected)
