"""Tests for physical plan optimizations that results on small datasets cannot verify."""

import re

import pytest

from starmart.catalog import discover_queries
from starmart.marts.cube import cube_births
from starmart.marts.dashboard import DashboardFilters, publish_extract, select_births
from starmart.operators.sizing import estimate_scan_bytes
from starmart.plans.state_load import to_facts, validate_state_rows, year_guard
from starmart.plans.warehouse import Warehouse, initialize_warehouse
from starmart.schemas import NAMES, STATE_LIST, STATE_NAMES
from starmart.sources.tables import read_table
from starmart.star import Star
from tests.helpers import assert_same_rows, create_dataframe

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["consistency_common_years"](spark, small_dir), "formatted")
    assert all(
        "GreaterThan(births,0)" in line for line in re.findall("PushedFilters.*", plan)
    )
    assert set(re.findall(r"(\w+):(?:string|bigint)", plan)) == {
        "first_name",
        "birth_year",
        "gender",
        "births",
    }


def test_year_filter_prunes_stored_partitions(warehouse, small_dir, plan_of):
    warehouse.starting_from(small_dir).compact()
    plan = plan_of(
        select_births(warehouse.star(), DashboardFilters(years=(1980, 1981))),
        "formatted",
    )
    assert re.search("PartitionFilters.*1980-01-01.*1981-12-31", plan)
    plan = plan_of(publish_extract(warehouse).where("birth_year = 1980"), "formatted")
    assert re.search("PartitionFilters.*1980", plan)


def test_state_validation_and_year_guard_avoid_joins_and_shuffles(
    spark, small_dir, plan_of
):
    star = Star.read(spark, small_dir)
    valid_df = validate_state_rows(
        read_table(spark, small_dir, STATE_NAMES), star.states, star.genders
    ).loadable
    plan = plan_of(year_guard(valid_df, star), "formatted")
    assert re.search(r"PushedFilters.*Not\(In\(birth_year", plan)
    assert not re.search("Join|Exchange|from_json", plan)


@pytest.mark.parametrize(
    "name",
    [
        "chart_point_sample",
        "rising_falling_names",
        "state_signature_names",
        "top_names_by_state",
        "trending_names",
    ],
)
def test_top_n_queries_apply_partial_limit_before_shuffle(
    spark, small_dir, plan_of, name
):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(QUERIES[name](spark, small_dir))
    )


@pytest.mark.parametrize(
    "name",
    ["consistency_report", "manifest_check", "state_similarity", "trending_names"],
)
def test_queries_use_only_equi_joins(shuffling_spark, small_dir, plan_of, name):
    plan = plan_of(QUERIES[name](shuffling_spark, small_dir))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_initializing_new_table_skips_full_outer_join(warehouse, small_dir, plan_of):
    members_df = initialize_warehouse(
        warehouse, read_table(warehouse.spark, small_dir, STATE_LIST)
    )
    assert "FullOuter" not in plan_of(members_df)


def test_large_name_dimension_join_is_salted_or_skipped_not_broadcast(
    spark, sample_dir, plan_of
):
    session = spark.newSession()
    star = Star.read(session, sample_dir)
    assert "BroadcastHashJoin [name_id" in plan_of(star.view())

    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", estimate_scan_bytes(star.names) - 1
    )
    join_plan = plan_of(star.view())
    assert "SortMergeJoin [name_id" in join_plan and "_task" in join_plan
    assert not re.search(r"\bExchange", plan_of(star.checked()))


def test_small_load_does_not_shuffle_a_large_name_dimension(spark, tmp_path, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    warehouse = Warehouse(session, str(tmp_path))
    names_df = session.range(50_000).selectExpr(
        "id AS name_id", "hex(id % 40000) AS first_name"
    )
    warehouse.append(NAMES, names_df)
    input_df = create_dataframe(
        session, {"first_name": "string"}, [("FF",), ("FF",), ("Ada",), (None,)]
    )

    warehouse.add_names(input_df)
    facts_df = to_facts(input_df, warehouse.read(NAMES)).select("first_name", "name_id")
    assert_same_rows(facts_df, [("FF", 255), ("FF", 255), ("Ada", 50_000)])
    assert NAMES.name not in plan_of(facts_df, "formatted")


def test_cube_rolls_up_between_two_shuffles(spark, small_dir, plan_of):
    plan = plan_of(cube_births(Star.read(spark, small_dir)))
    operators = re.findall(r"\b(Exchange|Generate)\b", plan)
    assert operators[-8:] == ["Exchange", *["Generate"] * 4, *["Exchange"] * 3]
