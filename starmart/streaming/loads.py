"""Streaming star schema loads: append state rows as facts and upsert name origins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from starmart.concurrency import run_concurrently
from starmart.functions.rules import fails, is_valid_name
from starmart.operators.joins import lookup_join
from starmart.operators.keys import with_compact_ids
from starmart.plans.origin_history import is_valid_statement
from starmart.plans.state_load import to_facts, validate_state_rows
from starmart.plans.warehouse import Warehouse
from starmart.schemas import (
    FACTS,
    GENDERS,
    NAMES,
    ORIGIN_UPDATES,
    STATE_NAMES,
    STATES,
    Table,
)
from starmart.sources.literals import create_literal_df
from starmart.sources.scratch import materialize
from starmart.sources.store import Batch
from starmart.sources.tables import stream_table
from starmart.streaming.runner import start
from starmart.streaming.sinks import ChangeLog

STREAM_QUARANTINE = STATE_NAMES.derive("quarantine_streamed_rows", problem="string")
IGNORED_STATEMENTS = ORIGIN_UPDATES.derive("quarantine_statements")
STREAM_START = Table("origin_stream_start", {"last_name_id": "bigint"})
LATEST_STATEMENTS = ChangeLog(
    Table(
        "winning_statements",
        {
            "first_name": "string",
            "valid_from": "timestamp_ntz",
            "update_id": "bigint",
            "stated_origin": "string",
        },
    ),
    ["first_name"],
)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    `dropDuplicates` would shuffle all copies of a row to one task, whereas an aggregation combines
    them map-side. The timestamp is constant within a batch, even on replay, so a row is new if its
    first and last seen timestamps are equal.
    """
    return (
        stream_df.withColumn("seen_at", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def follow_state_rows(
    warehouse: Warehouse, state: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and load streamed state rows as facts, inserting each batch's new names first."""
    warehouse.create(NAMES, FACTS, STREAM_QUARANTINE)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        validated = validate_state_rows(
            batch_df, warehouse.read(STATES), warehouse.read(GENDERS)
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(STREAM_QUARANTINE, validated.refused, batch),
            lambda: warehouse.add_names(validated.loadable),
        )
        facts_df = to_facts(validated.loadable, warehouse.read(NAMES))
        warehouse.append_facts(
            with_compact_ids(facts_df, "fact_id", warehouse.last_id(FACTS)), batch
        )
        warehouse.merge_recent(FACTS, warehouse.laid_out)
        warehouse.merge_recent(NAMES)
        warehouse.merge_recent(STREAM_QUARANTINE)

    return start(
        warehouse,
        "state_rows",
        deduplicate_stream(state),
        process_batch,
        "update",
        every,
    )


def follow_origin_statements(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of origin statements into the name dimension.

    Each name gets the origin from its latest statement by valid_from, then update_id, regardless of
    arrival order. The latest statement per name is stored for comparison with later batches.
    Each batch writes only the dimension rows it references.
    """
    warehouse.create(NAMES, IGNORED_STATEMENTS, LATEST_STATEMENTS.stored)
    is_valid = is_valid_statement() & is_valid_name()

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        valid_df = LATEST_STATEMENTS.table.conform(
            batch_df.where(is_valid).withColumnRenamed("origin", "stated_origin")
        )
        affected_names_df = valid_df.select("first_name").distinct()
        latest_df = (
            LATEST_STATEMENTS.read(warehouse)
            .join(affected_names_df, "first_name", "left_semi")
            .union(valid_df)
            .groupBy("first_name")
            .agg(
                F.max(struct("valid_from", "update_id", "stated_origin")).alias(
                    "winner"
                )
            )
            .select("first_name", "winner.*")
        )
        latest_df, *_ = run_concurrently(
            warehouse.spark,
            lambda: materialize(latest_df),
            lambda: warehouse.append(
                IGNORED_STATEMENTS, batch_df.where(fails(is_valid)), batch
            ),
            lambda: warehouse.add_names(valid_df),
        )
        names_df = lookup_join(warehouse.read(NAMES), latest_df, "first_name")
        updated_df = names_df.withColumn("origin", col("stated_origin"))
        run_concurrently(
            warehouse.spark,
            lambda: LATEST_STATEMENTS.upsert(warehouse, latest_df, batch),
            lambda: warehouse.replace_keys(
                NAMES, latest_df.select("first_name"), updated_df, batch
            ),
        )
        warehouse.merge_recent(NAMES)
        warehouse.merge_recent(IGNORED_STATEMENTS)

    return start(warehouse, "origin_statements", updates, process_batch, every=every)


def _last_id_before_stream(warehouse: Warehouse) -> int:
    """Return the name_id high-water mark at the origin stream's first start, persisting it once."""
    if not warehouse.exists(STREAM_START):
        max_id_df = create_literal_df(
            warehouse.spark, STREAM_START, [(warehouse.last_id(NAMES),)]
        )
        warehouse.replace(STREAM_START, max_id_df)
    return warehouse.read(STREAM_START).first().last_name_id


def stream_state_fact_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the available state rows into an initially empty fact table and return its facts."""
    warehouse = Warehouse(spark, root).starting_from(data_dir, NAMES, STATES, GENDERS)
    state_df = stream_table(spark, data_dir, STATE_NAMES)
    follow_state_rows(warehouse, state_df, every).awaitTermination()
    return lookup_join(warehouse.read(FACTS), warehouse.read(NAMES), "name_id").select(
        "row_id", *NAMES.columns, "year_date", "gender_id", "state_id", "births"
    )


def stream_origin_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the available origin statements and return each name with its latest statement."""
    warehouse = Warehouse(spark, root).starting_from(data_dir, NAMES)
    is_new = col("name_id") > _last_id_before_stream(warehouse)
    updates_df = stream_table(spark, data_dir, ORIGIN_UPDATES)
    follow_origin_statements(warehouse, updates_df, every).awaitTermination()
    latest_df = LATEST_STATEMENTS.read(warehouse)
    names_df = lookup_join(warehouse.read(NAMES), latest_df, "first_name", "left")
    return names_df.select(
        *NAMES.columns, "update_id", "valid_from", is_new.alias("is_new")
    )
