"""Streaming aggregates: state totals, top names by year, and state/national reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from starmart.analysis.cells import (
    CELL_KEYS,
    sum_births_by,
    filter_male_female,
    drop_null_cell_keys,
    union_sources,
    aggregate_source_measures,
)
from starmart.functions.measures import zero_if_null, total
from starmart.functions.rules import year_of_date
from starmart.operators.ranking import top_n_per_group
from starmart.operators.sizing import broadcast_if_small
from starmart.schemas import FACTS, GENDERS, NATIONAL_NAMES, STATE_NAMES, STATES, Table
from starmart.sources.store import Batch, Store
from starmart.sources.tables import read_tables, stream_table
from starmart.streaming.runner import start
from starmart.streaming.sinks import ChangeLog, add_up, publish

STATE_TOTALS = Table(
    "live_state_totals",
    {
        "state_code": "string",
        "birth_year": "bigint",
        "gender": "string",
        "state_long": "string",
        "facts": "bigint",
        "births": "bigint",
    },
)
LOADED_TOTALS = STATE_TOTALS.derive("loaded_state_totals")
TOTALS_KEY = ["state_code", "birth_year", "gender", "state_long"]
TOP_NAMES = Table(
    "live_top_names",
    {
        "birth_year": "bigint",
        "gender": "string",
        "place": "bigint",
        "first_name": "string",
        "births": "bigint",
    },
)
SOURCE_GAPS = ChangeLog(
    Table(
        "live_source_gaps",
        {
            "first_name": "string",
            "gender": "string",
            "birth_year": "bigint",
            "state_births": "bigint",
            "national_births": "bigint",
            "gap": "bigint",
            "status": "string",
        },
    ),
    CELL_KEYS,
)


def _aggregate_state_totals(
    facts_df: DataFrame, states: DataFrame, genders: DataFrame
) -> DataFrame:
    return (
        facts_df.where("year_date IS NOT NULL")
        .join(broadcast_if_small(states), "state_id")
        .join(broadcast_if_small(genders), "gender_id")
        .withColumn("birth_year", year_of_date())
        .groupBy(TOTALS_KEY)
        .agg(count("*").alias("facts"), total("births").alias("births"))
    )


def _update_loaded_totals(store: Store, states: DataFrame, genders: DataFrame) -> None:
    """Add the facts loaded into the store since the last update to the running totals.

    The fact_id high-water mark serves as the batch number. IDs increase monotonically and survive
    compaction, so no fact is double-counted. Facts with a null `source` were registered through
    `Store.adopt` and are counted by the stream instead.
    """
    if not store.exists(FACTS):
        return
    batch = Batch(FACTS.name, store.last_id(FACTS))
    is_new = col("fact_id").between(
        store.last_batch(LOADED_TOTALS, FACTS.name) + 1, batch.number
    )
    loaded_df = store.read(FACTS).where(is_new & isnotnull("source"))
    add_up(
        store,
        LOADED_TOTALS,
        TOTALS_KEY,
        _aggregate_state_totals(loaded_df, states, genders),
        batch,
    )


def start_state_totals_stream(
    store: Store,
    facts_df: DataFrame,
    states: DataFrame,
    genders: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain totals by state, year and gender over streamed facts and facts appended by loads.

    The grouping keys have low cardinality, so each batch overwrites the whole table. Only appends
    are tracked: corrections that update or delete counted facts are not reflected in the totals.
    """
    store.create(STATE_TOTALS, LOADED_TOTALS)
    # A new fact table version adds nothing to this aggregation, but it triggers a micro-batch.
    input_df = facts_df.unionByName(store.changes(FACTS), allowMissingColumns=True)
    totals_df = _aggregate_state_totals(input_df, states, genders)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        _update_loaded_totals(store, states, genders)
        sum_exprs = (F.sum(measure).alias(measure) for measure in ("facts", "births"))
        combined_df = (
            batch_df.unionByName(store.read(LOADED_TOTALS))
            .groupBy(TOTALS_KEY)
            .agg(*sum_exprs)
        )
        publish(store, STATE_TOTALS, combined_df, batch)

    return start(store, "state_totals", totals_df, process_batch, "complete", every)


def follow_top_names(
    store: Store, state: DataFrame, places: int = 10, every: str | None = None
) -> StreamingQuery:
    """Maintain the top names per year and gender from a stream of state rows.

    Totals only increase, so it is enough to rank the previous top names and the updated totals.
    """
    store.create(TOP_NAMES)

    def process_batch(changes_df: DataFrame, batch: Batch) -> None:
        def get_top_names(df: DataFrame) -> DataFrame:
            order_by = [desc("births"), "first_name"]
            return top_n_per_group(df, ["birth_year", "gender"], order_by, places)

        candidates_df = get_top_names(changes_df).unionByName(store.read(TOP_NAMES))
        latest_df = candidates_df.groupBy(*CELL_KEYS).agg(
            F.max("births").alias("births")
        )
        publish(store, TOP_NAMES, get_top_names(latest_df), batch)

    totals_df = sum_births_by(filter_male_female(state), *CELL_KEYS)
    return start(store, "top_names", totals_df, process_batch, "update", every)


def follow_source_gaps(
    store: Store, state: DataFrame, national: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Reconcile both streams, maintaining totals, gap and status per cell (name, gender, year).

    Uses a union and aggregation instead of a stream-stream join. This keeps one state store row per
    cell, regardless of the delay between the two sources.
    """
    store.create(SOURCE_GAPS.stored)
    source_dfs = (
        drop_null_cell_keys(df).withColumn("births", zero_if_null("births"))
        for df in (state, national)
    )
    gap = col("national_births") - col("state_births")
    status = (
        when(col("national_births").isNull(), "state_only")
        .when(col("state_births").isNull(), "national_only")
        .when(gap < 0, "state_exceeds")
        .otherwise("matched")
    )
    cells_df = aggregate_source_measures(
        union_sources(*source_dfs), CELL_KEYS
    ).withColumns({"gap": gap, "status": status})

    def process_batch(changes_df: DataFrame, batch: Batch) -> None:
        SOURCE_GAPS.upsert(store, changes_df, batch)

    return start(store, "source_gaps", cells_df, process_batch, "update", every)


def stream_state_totals(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the available facts and return the totals by state, year and gender."""
    store = Store(spark, root)
    states_df, genders_df = read_tables(spark, data_dir, STATES, GENDERS)
    facts_df = stream_table(spark, data_dir, FACTS)
    start_state_totals_stream(
        store, facts_df, states_df, genders_df, every
    ).awaitTermination()
    return store.read(STATE_TOTALS)


def stream_top_names(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the available state rows and return the top ten names per year and gender."""
    store = Store(spark, root)
    state_df = stream_table(spark, data_dir, STATE_NAMES)
    follow_top_names(store, state_df, every=every).awaitTermination()
    return store.read(TOP_NAMES)


def stream_source_gaps(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the available state and national rows and return their per-cell reconciliation."""
    store = Store(spark, root)
    stream_dfs = (
        stream_table(spark, data_dir, table) for table in (STATE_NAMES, NATIONAL_NAMES)
    )
    follow_source_gaps(store, *stream_dfs, every).awaitTermination()
    return SOURCE_GAPS.read(store)
