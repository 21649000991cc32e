"""Incremental staging: persist parsed records so that only new or changed files are parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from starmart.operators.joins import lookup_join
from starmart.operators.screening import only
from starmart.plans.builds import RawTables
from starmart.schemas import ORIGIN_NAMES, STATE_NAMES, Table
from starmart.sources.archives import (
    unpack_csv_chunks,
    compute_digests,
    deduplicate_source_files,
)
from starmart.sources.delivery import read_delivery, read_landed
from starmart.sources.layouts import ALL_LAYOUTS, parse_files
from starmart.sources.scratch import materialize
from starmart.sources.store import Store

VALUE_COLUMNS = {**STATE_NAMES.columns, **ORIGIN_NAMES.columns}
FILE_RECORDS = Table(
    "file_records",
    {
        "file_name": "string",
        "source": "string",
        **VALUE_COLUMNS,
        "problem": "string",
        "record": "string",
    },
)
PARSED_FILES = Table("parsed_files", {"file_name": "string", "md5_hex": "string"})


def restage_changed_files(store: Store, files: DataFrame) -> DataFrame:
    """Replace the stored records of each new or changed file, and return those files' versions.

    Files that are no longer delivered keep their records. A changed file is removed from
    parsed_files until its records are stored, so after an interrupted run it is reparsed regardless
    of version. Only the changed files' records are written; nothing is written if none changed.
    """
    store.create(FILE_RECORDS, PARSED_FILES)
    parsed_versions = store.read(PARSED_FILES)
    new_versions = materialize(
        PARSED_FILES.conform(compute_digests(files)).subtract(parsed_versions)
    )
    if not new_versions.isEmpty():
        changed_files = new_versions.select("file_name")
        records = parse_files(
            unpack_csv_chunks(only(files, changed_files)), ALL_LAYOUTS
        )
        store.replace(
            PARSED_FILES, parsed_versions.join(changed_files, "file_name", "left_anti")
        )
        store.replace_keys(FILE_RECORDS, changed_files, records)
        store.append(PARSED_FILES, new_versions)
        store.merge_recent(FILE_RECORDS)
    return new_versions


def read_accepted_sources(store: Store) -> RawTables:
    """Return the accepted records as the raw input tables for a refresh."""
    accepted_records = store.read(FILE_RECORDS).where("problem IS NULL")
    return RawTables(
        *(
            accepted_records.where(col("source") == layout.source)
            for layout in ALL_LAYOUTS
        )
    )


def changed_file_restage(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply a delivery to the stored records, and return the accepted ones with a `restaged` flag.

    A store with no records yet is first seeded from the landed files.
    """
    store = Store(spark, root)
    if not store.part_count(FILE_RECORDS):
        restage_changed_files(store, read_landed(spark, data_dir))
    restaged_files = restage_changed_files(
        store, deduplicate_source_files(read_delivery(spark, data_dir).files)
    )
    accepted_records = store.read(FILE_RECORDS).where("problem IS NULL")
    return lookup_join(accepted_records, restaged_files, "file_name", "left").select(
        "file_name", "source", *VALUE_COLUMNS, isnotnull("md5_hex").alias("restaged")
    )
