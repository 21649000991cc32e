"""Staging layer: typed raw tables that each run overwrites and drops on completion."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from starmart.concurrency import run_concurrently
from starmart.schemas import (
    LANDED_FILES,
    NATIONAL_NAMES,
    ORIGIN_NAMES,
    RAW_NATIONAL,
    RAW_ORIGINS,
    RAW_STATE,
    STAGING_TABLES,
    STAR_TABLES,
    STATE_NAMES,
    Table,
)
from starmart.sources.csv_files import split_into_chunks
from starmart.sources.layouts import (
    MISSING_COLUMNS,
    NATIONAL_FILES,
    ORIGIN_FILES,
    STATE_FILES,
    Layout,
    parse_files,
)
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.store import Store
from starmart.sources.tables import union_sources, read_table, read_tables

REJECTED_RECORDS = Table(
    "quarantine_records",
    {
        "source": "string",
        "file_name": "string",
        "problem": "string",
        "record": "string",
    },
)
SKIPPED_FILES = Table(
    "quarantine_files",
    {"source": "string", "file_name": "string", "missing_columns": "string"},
)

# Pre-staging hook. It may transform the rows, or validate them and raise.
PrepareFn = Callable[[DataFrame], DataFrame]


def stage(
    store: Store, table: Table, rows: DataFrame, prepare: PrepareFn | None = None
) -> DataFrame:
    """Overwrite a staging table and return it. Raises on a missing column or a failed write."""
    store.replace(table, prepare(rows) if prepare else rows)
    return store.read(table)


def route_parsed_rows(
    parsed: DataFrame, layouts: Sequence[Layout]
) -> list[tuple[Table, DataFrame]]:
    """Route parsed rows to each layout's staging table and the two quarantine tables."""
    problem = col("problem")
    accepted = parsed.where(problem.isNull())
    # Deduplicate, since a chunked file reports its missing columns once per chunk.
    skipped = SKIPPED_FILES.conform(parsed.where(problem == MISSING_COLUMNS)).distinct()
    return [
        *(
            (layout.staging, accepted.where(col("source") == layout.source))
            for layout in layouts
        ),
        (REJECTED_RECORDS, parsed.where(problem != MISSING_COLUMNS)),
        (SKIPPED_FILES, skipped),
    ]


def stage_files(
    store: Store,
    files: DataFrame,
    layouts: Sequence[Layout],
    reject_rule: Column | None = None,
) -> None:
    """Overwrite each layout's staging table with the accepted CSV records.

    Rejected records go to quarantine_records, and files with missing columns to quarantine_files.
    """
    with scratch_scope(store.spark):
        targets = route_parsed_rows(
            materialize(parse_files(files, layouts, reject_rule)), layouts
        )
        run_concurrently(
            store.spark,
            *(partial(store.replace, table, rows) for table, rows in targets),
        )


def drop_staging(store: Store) -> None:
    """Drop the three staging tables if they exist, leaving other tables untouched.

    Only data staged by this run is deleted. Data from other runs is left to `Store.leftovers`.
    """
    for table in STAGING_TABLES:
        store.drop(table)


@contextmanager
def staging_scope(store: Store) -> Iterator[None]:
    """Drop the staging tables on exit, even after a failure, since each run restages its data."""
    try:
        yield
    finally:
        drop_staging(store)


def stored_row_counts(store: Store, tables: Sequence[Table]) -> DataFrame:
    """Return table_name and row_count for each of the given tables that exists."""
    counts = [
        store.read(table).agg(lit(table.name), count("*"))
        for table in tables
        if store.exists(table)
    ]
    return reduce(DataFrame.union, counts).toDF("table_name", "row_count")


def stage_count_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage the landed state and national files, and return the accepted records."""
    store = Store(spark, root)
    chunks = split_into_chunks(read_table(spark, data_dir, LANDED_FILES))
    stage_files(store, chunks, (STATE_FILES, NATIONAL_FILES))
    staged = union_sources(store.read(RAW_STATE), store.read(RAW_NATIONAL))
    return staged.select("source", "file_name", *STATE_NAMES.columns)


def stage_origin_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage the landed origin lists, and return the accepted records."""
    store = Store(spark, root)
    stage_files(
        store,
        split_into_chunks(read_table(spark, data_dir, LANDED_FILES)),
        (ORIGIN_FILES,),
    )
    return store.read(RAW_ORIGINS).select("file_name", *ORIGIN_NAMES.columns)


def staging_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging lifecycle alongside a copy of the star schema: stage, restage, clean up.

    Returns each table's row count before and after cleanup; rows_after is null for dropped tables.
    """
    store = Store(spark)

    def overwrite_tables(tables: Sequence[Table], inputs: Sequence[Table]) -> None:
        pairs = zip(tables, read_tables(spark, data_dir, *inputs))
        run_concurrently(
            spark, *(partial(store.replace, table, rows) for table, rows in pairs)
        )

    sources = (STATE_NAMES, NATIONAL_NAMES, ORIGIN_NAMES)
    tables = STAR_TABLES + STAGING_TABLES
    overwrite_tables(tables, STAR_TABLES + sources)
    overwrite_tables(STAGING_TABLES, sources)
    counts_before = materialize(stored_row_counts(store, tables)).toDF(
        "table_name", "rows_before"
    )
    drop_staging(store)
    counts_after = stored_row_counts(store, tables).toDF("table_name", "rows_after")
    return counts_before.join(counts_after, "table_name", "left")
