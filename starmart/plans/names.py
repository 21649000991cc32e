"""Maintain the name dimension: add new members and merge duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from starmart.concurrency import run_concurrently
from starmart.functions.measures import zero_if_null
from starmart.functions.rules import fails, is_valid_name
from starmart.functions.text import normalize_name
from starmart.operators.joins import lookup_join
from starmart.plans.warehouse import Warehouse
from starmart.schemas import FACTS, NAMES, STATE_NAMES, Table
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_table

NAME_QUARANTINE = Table(
    "quarantine_names", {"first_name": "string", "row_count": "bigint"}
)


def load_names(warehouse: Warehouse, rows: DataFrame) -> None:
    """Add new names from `rows` to the dimension, and quarantine null or overlong names."""
    invalid_rows = rows.where(fails(is_valid_name()))
    rejected_names = invalid_rows.groupBy("first_name").agg(
        count("*").alias("row_count")
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.add_names(rows),
        lambda: warehouse.replace(NAME_QUARANTINE, rejected_names),
    )


def choose_survivors(names: DataFrame) -> DataFrame:
    """Map each name_id to the oldest member with its normalized name (survivor_id, survivor_name).

    A member whose normalized name is null maps to itself.
    """
    member_struct = expr("struct(name_id AS survivor_id, first_name AS survivor_name)")
    normalized_names = materialize(
        names.drop("origin").withColumn("form", normalize_name("first_name"))
    )
    oldest_members = normalized_names.groupBy("form").agg(
        F.min(member_struct).alias("oldest")
    )
    return (
        lookup_join(normalized_names, oldest_members, "form", "left")
        .select("name_id", coalesce("oldest", member_struct).alias("survivor"))
        .select("name_id", "survivor.*")
    )


def merge_members(warehouse: Warehouse) -> DataFrame:
    """Merge members whose names differ only in case, padding or Unicode form.

    Facts are remapped before duplicate members are deleted, so an interrupted run leaves no orphans
    and a rerun completes the merge. Returns each original member's survivor and fact counts.
    """
    names = warehouse.read(NAMES)
    facts = warehouse.read(FACTS)
    survivors = choose_survivors(names)
    is_duplicate = col("name_id") != col("survivor_id")
    id_mapping = materialize(
        survivors.where(is_duplicate).select("name_id", "survivor_id")
    )

    if not id_mapping.isEmpty():
        remapped_facts = lookup_join(facts, id_mapping, "name_id").withColumn(
            "name_id", col("survivor_id")
        )
        warehouse.replace_facts(id_mapping.select("name_id"), remapped_facts)
        warehouse.replace(NAMES, names.join(id_mapping, "name_id", "left_anti"))

    counts_before = facts.groupBy("name_id").agg(count("*").alias("before"))
    counts_after = (
        warehouse.read(FACTS).groupBy("name_id").agg(count("*").alias("after"))
    )
    return (
        survivors.join(counts_before, "name_id", "left")
        .join(counts_after, "name_id", "left")
        .select(
            *survivors.columns,
            zero_if_null(when(is_duplicate, col("before"))).alias("facts_moved"),
            zero_if_null("after").alias("facts_after"),
        )
    )


def name_dimension_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the name dimension from the state source, and return it with new members flagged."""
    warehouse = Warehouse(spark, root).starting_from(data_dir, NAMES)
    previous_max_id = warehouse.last_id(NAMES)
    load_names(warehouse, read_table(spark, data_dir, STATE_NAMES))
    return warehouse.read(NAMES).withColumn("is_new", col("name_id") > previous_max_id)


def name_member_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate the name dimension, and return each member's survivor and fact counts."""
    return merge_members(Warehouse(spark, root).starting_from(data_dir, NAMES, FACTS))
