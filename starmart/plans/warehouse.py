"""Warehouse initialization, and the name and fact writes that assign surrogate keys."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, some

from starmart.concurrency import run_concurrently
from starmart.functions.rules import is_valid_name
from starmart.operators.joins import lookup_join, prefilter_by_keys
from starmart.operators.keys import min_id_per_key, sparse_id, with_dense_ids
from starmart.operators.sizing import fits_broadcast, rebalance_for_write
from starmart.operators.upsert import upsert
from starmart.schemas import (
    FACTS,
    GENDERS,
    NAMES,
    STAR_TABLES,
    STATE_LIST,
    STATES,
    Table,
)
from starmart.seeds import (
    ANONYMIZED_STATE,
    ANONYMIZED_STATE_ID,
    GENDER_DOMAIN,
    US_STATES,
)
from starmart.sources.literals import create_literal_df
from starmart.sources.store import Batch, Store
from starmart.sources.tables import read_table, table_path
from starmart.star import Star


def member_ids(names: DataFrame) -> DataFrame:
    """Map each first_name to its name_id, using the lowest id for duplicate names."""
    return min_id_per_key(names, "first_name", "name_id")


class Warehouse(Store):
    """A store for the star schema, along with staging tables, quarantine tables and marts."""

    def starting_from(self, data_dir: str, *tables: Table) -> Warehouse:
        """Register the given tables (default: all star tables) from `data_dir` unless they exist.

        The source data is neither copied nor modified. Returns `self`.
        """
        for table in tables or STAR_TABLES:
            self.adopt(table, table_path(data_dir, table))
        return self

    def star(self) -> Star:
        return Star(*(self.read(table) for table in STAR_TABLES))

    def add_names(self, rows: DataFrame) -> None:
        """Insert each new, valid first_name into the name dimension with the default origin."""
        existing_names = prefilter_by_keys(
            self.read(NAMES).select("first_name"), rows, "first_name"
        )
        new_names = (
            rows.where(is_valid_name())
            .select("first_name", lit(False).alias("is_member"))
            .union(existing_names.select("first_name", lit(True)))
            .groupBy("first_name")
            .agg(some("is_member").alias("is_member"))
            .where("NOT is_member")
        )
        max_used_id = max(self.last_id(NAMES), self._highest_name_id_in_facts)
        self.append(
            NAMES, with_dense_ids(new_names, "first_name", "name_id", max_used_id)
        )

    def laid_out(self, facts: DataFrame) -> DataFrame:
        """Rebalance facts by year for even file sizes, sort by dimension key and fill null ids."""
        if "fact_id" not in facts.columns:
            facts = facts.withColumn("fact_id", lit(None).cast("bigint"))
        return (
            rebalance_for_write(facts, "year_date")
            .sortWithinPartitions(
                "year_date", "name_id", "gender_id", "state_id", "births"
            )
            .withColumn("fact_id", coalesce("fact_id", sparse_id(self.last_id(FACTS))))
        )

    def append_facts(self, facts: DataFrame, batch: Batch | None = None) -> None:
        """Append facts atomically, assigning ids greater than all previous ones."""
        self.append(FACTS, self.laid_out(facts), batch)

    def replace_facts(self, keys: DataFrame, facts: DataFrame) -> None:
        """Replace the facts matching `keys`, a materialized single-column DataFrame, with `facts`.

        Unmatched facts are rewritten only if `keys` is too large for readers to broadcast.
        """
        if fits_broadcast(keys):
            self.replace_keys(FACTS, keys, self.laid_out(facts))
        else:
            unmatched_facts = lookup_join(
                self.read(FACTS), keys, keys.columns, "left_anti"
            )
            self.replace(
                FACTS, self.laid_out(unmatched_facts.unionByName(FACTS.conform(facts)))
            )

    def facts_after(self, fact_id: int) -> DataFrame:
        """Return facts added since `last_id` was `fact_id`. Parquet statistics prune older data."""
        return self.read(FACTS).where(col("fact_id") > fact_id)

    def compact(self) -> None:
        """Compact the small name and fact files left by repeated loads. Rows are unchanged."""
        run_concurrently(
            self.spark,
            lambda: self.replace(NAMES, self.read(NAMES).hint("rebalance")),
            lambda: self.replace(FACTS, self.laid_out(self.read(FACTS))),
        )

    @cached_property
    def _highest_name_id_in_facts(self) -> int:
        """The highest name_id in the facts above the name dimension's last id, or 0 if none.

        Reusing such an id would link orphaned facts to a new name. Lower ids are irrelevant, so
        Parquet statistics prune nearly all facts.
        """
        if not self.part_count(FACTS):
            return 0
        orphaned_facts = self.read(FACTS).where(col("name_id") > self.last_id(NAMES))
        return orphaned_facts.agg(F.max("name_id")).first()[0] or 0


def _incoming_states(warehouse: Warehouse, state_list: DataFrame | None) -> DataFrame:
    """Return the states to upsert. A new warehouse always gets the anonymized state for top-ups.

    Without `state_list`, an existing warehouse keeps its states and a new one gets the US states.
    """
    if warehouse.part_count(STATES):
        return (
            warehouse.read(STATES) if state_list is None else STATES.conform(state_list)
        )
    seed_rows = [(ANONYMIZED_STATE_ID, ANONYMIZED_STATE, ANONYMIZED_STATE)]
    if state_list is None:
        seed_rows += [
            (state_id, *state) for state_id, state in enumerate(US_STATES.items(), 1)
        ]
        return create_literal_df(warehouse.spark, STATES, seed_rows)
    provided_states = STATES.conform(state_list)
    anonymized = create_literal_df(warehouse.spark, STATES, seed_rows)
    return provided_states.union(
        anonymized.join(provided_states, "state_id", "left_anti")
    )


def initialize_warehouse(
    warehouse: Warehouse, state_list: DataFrame | None = None
) -> DataFrame:
    """Create any missing star schema tables and upsert the static dimensions by id.

    Dimension rows are never deleted, since facts may reference them. Returns every static
    dimension row with its upsert outcome.
    """
    spark = warehouse.spark
    warehouse.create(*STAR_TABLES)
    gender_list = create_literal_df(spark, GENDERS, enumerate(GENDER_DOMAIN))
    states = upsert(
        warehouse.read(STATES), _incoming_states(warehouse, state_list), "state_id"
    )
    genders = upsert(warehouse.read(GENDERS), gender_list, "gender_id")
    run_concurrently(
        spark,
        lambda: warehouse.replace(STATES, states),
        lambda: warehouse.replace(GENDERS, genders),
    )
    return (
        states.select(lit("state"), "state_id", "state_code", "state_long", "outcome")
        .union(
            genders.select(lit("gender"), "gender_id", "gender", lit(None), "outcome")
        )
        .toDF("dimension", "member_id", "code", "long_name", "outcome")
    )


def warehouse_init(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Initialize a warehouse from the static dimensions in `data_dir` and update them."""
    warehouse = Warehouse(spark, root).starting_from(data_dir, STATES, GENDERS)
    return initialize_warehouse(warehouse, read_table(spark, data_dir, STATE_LIST))
