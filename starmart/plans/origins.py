"""Enrich the name dimension with origins from lists of names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    size,
    some,
    sort_array,
    when,
)

from starmart.operators.joins import lookup_join
from starmart.plans.staging import PrepareFn, stage
from starmart.plans.warehouse import Warehouse
from starmart.schemas import NAMES, ORIGIN_NAMES, ORIGIN_UPDATES, RAW_ORIGINS
from starmart.seeds import LISTED_ORIGIN, UNKNOWN_ORIGIN
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_as_stored, read_tables


def with_listed_origin(
    names: DataFrame, origin_list: DataFrame, label: str = LISTED_ORIGIN
) -> DataFrame:
    """Set the origin of listed members to `label`, with `changed` flagging those that differed.

    All other members keep their origin, including one assigned by an earlier list.
    """
    labels = origin_list.select("first_name").distinct().withColumn("label", lit(label))
    origin = coalesce("label", "origin")
    return lookup_join(names, labels, "first_name", "left").select(
        "name_id",
        "first_name",
        origin.alias("origin"),
        (~origin.eqNullSafe(col("origin"))).alias("changed"),
    )


def mark_origins(
    warehouse: Warehouse, origin_list: DataFrame, label: str = LISTED_ORIGIN
) -> DataFrame:
    """Update the origin of listed members in the stored name dimension, and return the result."""
    enriched_names = with_listed_origin(warehouse.read(NAMES), origin_list, label)
    warehouse.replace(NAMES, enriched_names)
    return enriched_names


def load_origin_list(
    warehouse: Warehouse,
    origin_list: DataFrame,
    label: str = LISTED_ORIGIN,
    prepare: PrepareFn | None = None,
) -> DataFrame:
    """Stage an origin list and apply it. A list without first_name raises `SchemaError`."""
    return mark_origins(
        warehouse, stage(warehouse, RAW_ORIGINS, origin_list, prepare), label
    )


def resolve_origin_claims(
    names: DataFrame, origin_list: DataFrame, updates: DataFrame
) -> DataFrame:
    """Resolve each member's origin across all sources, listing the candidate origins in `claims`.

    The origin list takes precedence. Otherwise a single candidate is applied, while conflicting
    (`disputed`) candidates leave the origin unchanged.
    """
    known_origins = updates.where(col("origin") != UNKNOWN_ORIGIN)
    claims = (
        known_origins.select("first_name", "origin", lit(False).alias("is_listed"))
        .union(origin_list.select("first_name", lit(LISTED_ORIGIN), lit(True)))
        .groupBy("first_name")
        .agg(
            collect_set("origin").alias("claimed"), some("is_listed").alias("is_listed")
        )
    )
    candidate_origins = coalesce(sort_array("claimed"), array())
    origin = (
        when(col("is_listed"), LISTED_ORIGIN)
        .when(size(candidate_origins) == 1, get(candidate_origins, 0))
        .otherwise(col("origin"))
    )
    return lookup_join(names, claims, "first_name", "left").select(
        "name_id",
        "first_name",
        origin.alias("origin"),
        array_join(candidate_origins, "|").alias("claims"),
        (size(candidate_origins) > 1).alias("disputed"),
    )


def apply_origin_claims(
    warehouse: Warehouse, origin_list: DataFrame, updates: DataFrame
) -> DataFrame:
    """Update the stored name dimension using `resolve_origin_claims`, and return the result."""
    resolved_names = materialize(
        resolve_origin_claims(warehouse.read(NAMES), origin_list, updates)
    )
    warehouse.replace(NAMES, resolved_names)
    return resolved_names


def origin_enrichment(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Enrich the name dimension from the origin list, and return the dimension."""
    warehouse = Warehouse(spark, root).starting_from(data_dir, NAMES)
    return load_origin_list(warehouse, read_as_stored(spark, data_dir, ORIGIN_NAMES))


def multi_origin_enrichment(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Enrich the name dimension from the origin list and the update feed, and flag conflicts."""
    warehouse = Warehouse(spark, root).starting_from(data_dir, NAMES)
    return apply_origin_claims(
        warehouse, *read_tables(spark, data_dir, ORIGIN_NAMES, ORIGIN_UPDATES)
    )
