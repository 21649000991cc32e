"""Tests that small changes are detected and written incrementally."""

import os
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from starmart.operators.keys import with_compact_ids
from starmart.plans import corrections
from starmart.plans.names import merge_members
from starmart.plans.repair import quarantine_orphans
from starmart.plans.warehouse import Warehouse, initialize_warehouse, warehouse_init
from starmart.quality.volumes import compare_volumes
from starmart.schemas import FACTS, NAMES, STATE_NAMES
from starmart.sources import store
from starmart.star import Star
from starmart.streaming.loads import stream_origin_upsert
from tests.helpers import (
    assert_same_rows,
    create_dataframe,
    read_table_rows,
    collect_tuples,
)


@pytest.mark.parametrize("job", [merge_members, quarantine_orphans])
def test_repairs_write_only_changed_facts(spark, warehouse, sample_dir, job):
    (original_dir,) = warehouse.starting_from(sample_dir).folders(FACTS)
    before_df = warehouse.read(FACTS)
    job(warehouse)
    base_dir, new_dir = warehouse.folders(FACTS)
    written_count = spark.read.schema(FACTS.ddl).parquet(new_dir).count()
    assert (
        base_dir == original_dir
        and written_count == warehouse.read(FACTS).exceptAll(before_df).count()
    )
    assert_same_rows(
        Warehouse(spark, warehouse.root).read(FACTS), warehouse.read(FACTS)
    )
    assert not [path for path in warehouse.leftovers() if FACTS.name in path]


def test_origin_upsert_stream_does_not_rewrite_name_dimension(
    spark, warehouse, small_dir
):
    (original_dir,) = warehouse.starting_from(small_dir).folders(NAMES)
    stream_origin_upsert(spark, small_dir, warehouse.root)
    assert warehouse.folders(NAMES)[0] == original_dir


def test_parts_files_and_ids_stay_bounded_over_many_batches(
    spark, warehouse, monkeypatch
):
    def create_names_df(start, stop, origin):
        df = spark.range(start, stop, numPartitions=2).selectExpr(
            "string(id) AS first_name"
        )
        keyed_df = with_compact_ids(df, "name_id", warehouse.last_id(NAMES))
        return keyed_df.withColumn("origin", lit(origin))

    monkeypatch.setattr(store, "MAX_PARTS", 3)
    warehouse.append(NAMES, create_names_df(0, 20_000, "old"))
    (base_dir,) = warehouse.folders(NAMES)
    for batch_id in range(12):
        updates_df = create_names_df(batch_id, batch_id + 2, f"batch {batch_id}")
        warehouse.replace_keys(NAMES, updates_df.select("first_name"), updates_df)
        warehouse.merge_recent(NAMES)
        assert warehouse.part_count(NAMES) <= 3
    assert (
        warehouse.folders(NAMES)[0] == base_dir
        and len(os.listdir(os.path.dirname(base_dir))) <= 12
    )
    names_df = Warehouse(spark, warehouse.root).read(NAMES)
    assert names_df.count() == 20_000 and warehouse.last_id(NAMES) == 20_024
    latest_origins = [(str(name), f"batch {min(name, 11)}") for name in range(13)]
    assert_same_rows(names_df.where("origin != 'old'").drop("name_id"), latest_origins)


def test_changed_year_is_replaced_despite_checksum_collision(
    spark, warehouse, monkeypatch
):
    def reload_years(births):
        rows = [(1, "Ada", 2000, "F", "NJ", births), (2, "Ada", 2001, "F", "NJ", 5)]
        result_df = corrections.reload_changed_years(
            warehouse, create_dataframe(spark, STATE_NAMES.columns, rows)
        )
        return dict(collect_tuples(result_df.select("birth_year", "outcome")))

    monkeypatch.setattr(corrections, "_row_hash", lambda: lit(0))
    initialize_warehouse(warehouse)
    assert reload_years(7) == {2000: "new", 2001: "new"}
    assert reload_years(8) == {2000: "replaced", 2001: "unchanged"}


def test_year_without_facts_is_reported_as_missing(spark, sample_dir):
    star = Star.read(spark, sample_dir).where(
        facts=col("year_date") != date(1985, 1, 1)
    )
    findings = set(
        collect_tuples(compare_volumes(star).select("birth_year", "finding"))
    )
    assert {(1985, "missing"), (1986, "too_many")} <= findings


def test_initialized_warehouse_can_bootstrap_from_existing_star_schema(
    spark, warehouse, small_dir
):
    warehouse_init(spark, small_dir, warehouse.root)
    facts_df = warehouse.starting_from(small_dir).read(FACTS)
    assert facts_df.count() == len(read_table_rows(small_dir, FACTS.name))
