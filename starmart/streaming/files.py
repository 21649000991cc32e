"""Streaming jobs that parse landed files into staging and verify them against the manifest."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if
from pyspark.sql.streaming import StreamingQuery

from starmart.concurrency import run_concurrently
from starmart.functions.measures import total
from starmart.operators.checksums import with_checksums, verify_checksums
from starmart.plans.staging import route_parsed_rows
from starmart.schemas import LANDED_FILES, MANIFEST_LINES, Table
from starmart.sources.csv_files import split_into_chunks
from starmart.sources.layouts import STATE_FILES, parse_files
from starmart.sources.scratch import materialize
from starmart.sources.store import Batch, Store
from starmart.sources.tables import read_table, stream_table
from starmart.streaming.runner import start
from starmart.streaming.sinks import add_up

INGESTED_TOTALS = Table(
    "live_ingested_totals",
    {
        "state_code": "string",
        "birth_year": "bigint",
        "records": "bigint",
        "file_count": "bigint",
        "births": "bigint",
    },
)
DAILY_ARRIVALS = Table(
    "live_daily_arrivals",
    {
        "landing_date": "date",
        "valid_files": "bigint",
        "stale_files": "bigint",
        "total_bytes": "bigint",
    },
)
STALE_FILES = Table(
    "stale_files", {"file_name": "string", "landed_at": "timestamp_ntz"}
)


def streaming_table(table: Table) -> Table:
    """Derive the streaming copy of a staging or quarantine table, isolated from batch loads."""
    return table.derive(f"streamed_{table.name.removeprefix('raw_')}")


def follow_state_files(
    store: Store, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append records from incoming state files to staging and update totals by state and year.

    Each file arrives exactly once, in a single batch, so file counts are additive across batches.
    """
    store.create(INGESTED_TOTALS)
    group_cols = ["state_code", "birth_year"]

    def process_batch(parsed_df: DataFrame, batch: Batch) -> None:
        totals_df = (
            parsed_df.where("problem IS NULL")
            .groupBy(*group_cols)
            .agg(
                count("*").alias("records"),
                countDistinct("file_name").alias("file_count"),
                total("births").alias("births"),
            )
        )
        targets = route_parsed_rows(parsed_df, [STATE_FILES])
        run_concurrently(
            store.spark,
            partial(add_up, store, INGESTED_TOTALS, group_cols, totals_df, batch),
            *(
                partial(store.append, streaming_table(table), df, batch)
                for table, df in targets
            ),
        )

    records_df = parse_files(split_into_chunks(files), [STATE_FILES])
    return start(store, "state_files", records_df, process_batch, every=every)


def start_checksum_stream(
    store: Store, files: DataFrame, manifest_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Verify incoming file checksums, record stale files for refetching and update daily totals."""
    store.create(DAILY_ARRIVALS, STALE_FILES)
    is_current = col("is_current")

    def process_batch(checksums_df: DataFrame, batch: Batch) -> None:
        verified_df = materialize(verify_checksums(checksums_df, manifest_df))
        totals_df = verified_df.groupBy(
            col("landed_at").cast("date").alias("landing_date")
        ).agg(
            count_if(is_current).alias("valid_files"),
            count_if(~is_current).alias("stale_files"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        run_concurrently(
            store.spark,
            lambda: store.append(STALE_FILES, verified_df.where(~is_current), batch),
            lambda: add_up(store, DAILY_ARRIVALS, ["landing_date"], totals_df, batch),
        )

    return start(
        store,
        "checksums",
        with_checksums(files).drop("file_bytes"),
        process_batch,
        every=every,
    )


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream landed files into staging and return the totals by state and year."""
    store = Store(spark, root)
    follow_state_files(
        store, stream_table(spark, data_dir, LANDED_FILES), every
    ).awaitTermination()
    return store.read(INGESTED_TOTALS)


def stream_file_verification(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Verify a stream of landed files against the manifest and return the daily totals."""
    store = Store(spark, root)
    manifest_df = read_table(spark, data_dir, MANIFEST_LINES)
    files_df = stream_table(spark, data_dir, LANDED_FILES)
    start_checksum_stream(store, files_df, manifest_df, every).awaitTermination()
    return store.read(DAILY_ARRIVALS)
