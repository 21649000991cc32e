"""Tests that high-cardinality aggregations scale task count, not task size, with input size."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from starmart.analysis.geography import compute_geographic_spread
from starmart.operators.cubes import cube_per_item
from starmart.operators.grouping import aggregate_by_key
from starmart.quality.audit import find_duplicate_cells
from starmart.schemas import STATES
from tests.helpers import assert_same_rows, create_dataframe

ROWS = 250_000


@pytest.fixture(scope="module")
def narrow_spark(spark):
    """Return a session with one shuffle partition, deliberately too few for the test data."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def assert_task_count_scales_with_size(spark, job):
    base_tasks, scaled_tasks = (
        job(spark.range(size)).rdd.getNumPartitions() for size in (ROWS, 3 * ROWS)
    )
    assert scaled_tasks >= 3 * base_tasks


def test_cube_task_count_scales_with_input_size(narrow_spark):
    def build_cube(numbers):
        df = numbers.selectExpr(
            "id % 999 AS item", "1 AS n", *(f"id % 2 AS {d}" for d in "abcd")
        )
        return cube_per_item(df, "item", list("abcd"), F.sum("n").alias("n"))

    assert_task_count_scales_with_size(narrow_spark, build_cube)


def create_facts_df(numbers, name_id_expr="id"):
    facts_df = numbers.selectExpr(
        "id AS fact_id", f"{name_id_expr} AS name_id", "id % 5 AS births"
    )
    year_expr = "make_date(int(2000 + name_id % 2), 1, 1) AS year_date"
    return facts_df.selectExpr(
        "*", year_expr, "name_id % 3 AS gender_id", "name_id % 50 AS state_id"
    )


def test_duplicate_detection_task_count_scales_with_input_size(narrow_spark):
    assert_task_count_scales_with_size(
        narrow_spark, lambda numbers: find_duplicate_cells(create_facts_df(numbers))
    )


def test_duplicate_detection_is_exact_for_hot_null_and_rare_keys(spark):
    name_id_expr = "CASE WHEN id < 100000 THEN NULL WHEN id < 200000 THEN 7 ELSE least(id, 499998) END"
    assert_same_rows(
        find_duplicate_cells(create_facts_df(spark.range(500_000), name_id_expr)),
        [
            (None, None, None, None, 100_000, 0, 5, 200_000),
            (7, date(2001, 1, 1), 1, 7, 100_000, 100_000, 5, 200_000),
            (499_998, date(2000, 1, 1), 0, 48, 2, 499_998, 2, 7),
        ],
    )


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(600_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    partition_id = spark_partition_id()
    counts_df = aggregate_by_key(
        skewed_df, ["key"], lambda df: df.groupBy("key", partition_id).count()
    )
    assert tuple(counts_df.agg(F.max("count"), F.sum("count")).first()) == (
        50_000,
        600_000,
    )


def spread_of(numbers, name="id DIV 4"):
    """Compute geographic spread over synthetic birth records.

    Each group of four rows covers states A and B in 2000, then in 2001, with 1 to 4 births.
    """
    births_df = numbers.selectExpr(
        f"string({name}) AS first_name",
        "2000 + id % 4 DIV 2 AS birth_year",
        "if(id % 2 = 0, 'A', 'B') AS state_code",
        "1 + id % 4 AS births",
    )
    return compute_geographic_spread(
        births_df,
        create_dataframe(numbers.sparkSession, STATES.columns, [(1, "A"), (2, "B")]),
    )


def test_geographic_spread_task_count_scales_with_input_size(narrow_spark):
    assert_task_count_scales_with_size(narrow_spark, spread_of)


def test_geographic_spread_is_correct_for_hot_key(spark):
    spread_df = spread_of(spark.range(400_000), "if(id < 200000, -1, id DIV 4 % 500)")
    assert_same_rows(
        spread_df, [(str(name), 2000, "B", 2, 2, 2000, 0.6) for name in range(-1, 500)]
    )
