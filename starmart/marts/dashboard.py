"""Publish the dashboard extract and run filtered dashboard queries."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_date

from starmart.operators.sizing import (
    broadcast_if_small,
    rebalance_for_write,
    materialize_for_size_stats,
)
from starmart.plans.warehouse import Warehouse
from starmart.schemas import Table
from starmart.seeds import ANONYMIZED_STATE, LISTED_ORIGIN
from starmart.star import Star

EXTRACT = Table(
    "dashboard_extract",
    {
        "fact_id": "bigint",
        "first_name": "string",
        "origin": "string",
        "gender": "string",
        "state_code": "string",
        "state_long": "string",
        "year_date": "date",
        "birth_year": "bigint",
        "births": "bigint",
    },
    partition_by="birth_year",
)


@dataclass(frozen=True)
class DashboardFilters:
    """The dashboard's five filters. A filter set to None is not applied.

    `name_pattern` is a regular expression matched anywhere in the name; `years` is inclusive.
    """

    state_codes: Collection[str] | None = None
    name_pattern: str | None = None
    genders: Collection[str] | None = None
    years: tuple[int, int] | None = None
    origins: Collection[str] | None = None


DEFAULT_FILTERS = DashboardFilters(
    state_codes=("AF", "OG", "LW", "JF", "GG", ANONYMIZED_STATE),
    name_pattern="[aA]",
    genders=("M", "F"),
    years=(1975, 1999),
    origins=(LISTED_ORIGIN,),
)


def select_births(star: Star, filters: DashboardFilters) -> DataFrame:
    """Sum births by state, name, gender and year for the rows matching `filters`.

    Each filter is pushed down to its table before the joins. This enables partition pruning by
    year, and avoids shuffling facts for the join when few names match.
    """
    star = star.dated()
    if filters.state_codes is not None:
        star = star.where(states=col("state_code").isin(list(filters.state_codes)))
    if filters.name_pattern is not None:
        star = star.where(names=col("first_name").rlike(filters.name_pattern))
    if filters.genders is not None:
        star = star.where(genders=col("gender").isin(list(filters.genders)))
    if filters.origins is not None:
        star = star.where(names=col("origin").isin(list(filters.origins)))
    if filters.years is not None:
        start_year, end_year = filters.years
        start_date = make_date(lit(start_year), lit(1), lit(1))
        end_date = make_date(lit(end_year), lit(12), lit(31))
        star = star.where(facts=col("year_date").between(start_date, end_date))
    facts = star.facts.join(broadcast_if_small(star.states), "state_id", "left_semi")
    return (
        star._replace(facts=facts, names=materialize_for_size_stats(star.names))
        .view()
        .groupBy("state_code", "first_name", "gender", "birth_year", "state_long")
        .agg(F.sum("births").alias("births"))
    )


def publish_extract(warehouse: Warehouse) -> DataFrame:
    """Overwrite the dashboard extract. The previous version stays readable until the write completes."""
    warehouse.replace(
        EXTRACT, rebalance_for_write(warehouse.star().view(), "birth_year")
    )
    return warehouse.read(EXTRACT)


def dashboard_extract(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the star schema as one denormalized table, partitioned by year, and return it."""
    return publish_extract(Warehouse(spark, root).starting_from(data_dir))


def star_slice(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    filters: DashboardFilters = DEFAULT_FILTERS,
) -> DataFrame:
    """Return birth totals matching `filters`, which default to the dashboard's initial filters."""
    return select_births(Star.read(spark, data_dir, root), filters)
