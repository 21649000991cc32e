"""Read a publisher's delivery: the source files, their checksum manifest and the state list."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from starmart.operators.screening import only
from starmart.schemas import LANDED_FILES, MANIFEST_LINES, SOURCE_FILES, STATE_LIST
from starmart.sources.archives import (
    unpack_csv_chunks,
    compute_digests,
    deduplicate_source_files,
)
from starmart.sources.csv_files import split_into_chunks
from starmart.sources.filesystem import FileSystem
from starmart.sources.literals import create_empty_df
from starmart.sources.scratch import materialize
from starmart.sources.tables import has_table, read_table, read_tables

MANIFEST_FILE = "hashes.txt"


class Delivery(NamedTuple):
    files: DataFrame
    manifest: DataFrame
    states: DataFrame | None


def read_state_list(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the state_list table from `folder`, or return None if it does not exist."""
    return (
        read_table(spark, folder, STATE_LIST)
        if has_table(spark, folder, STATE_LIST)
        else None
    )


def read_delivery(spark: SparkSession, folder: str) -> Delivery:
    """Read a table-based or file-based delivery.

    A table-based delivery has the source_files and manifest_lines tables, which suits large numbers
    of small files. A file-based delivery has `*.csv` and `*.csv.zip` files of any size, which are
    only listed here, and the manifest `hashes.txt`. Without a manifest, no file passes validation.
    """
    if not FileSystem(spark, folder).exists(folder):
        raise FileNotFoundError(folder)
    states = read_state_list(spark, folder)
    if has_table(spark, folder, SOURCE_FILES):
        return Delivery(
            *read_tables(spark, folder, SOURCE_FILES, MANIFEST_LINES), states
        )

    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.{csv,csv.zip}")
    files = reader.load(FileSystem(spark, folder).resolved(folder)).select(
        substring_index("path", "/", -1).alias("file_name"),
        "path",
        col("modificationTime").cast("timestamp_ntz").alias("published_at"),
    )
    if files.isEmpty():
        raise FileNotFoundError(
            f"{folder} has neither CSV files nor the table {SOURCE_FILES.name}"
        )
    manifest_path = f"{folder}/{MANIFEST_FILE}"
    has_manifest = FileSystem(spark, folder).exists(manifest_path)
    manifest = spark.read.text([manifest_path] if has_manifest else [])
    return Delivery(files, manifest.toDF("line_text"), states)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed_files table from previous runs, or return an empty DataFrame if missing."""
    if has_table(spark, folder, LANDED_FILES):
        return read_table(spark, folder, LANDED_FILES)
    return create_empty_df(spark, LANDED_FILES)


def read_csv_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV chunks from the landed_files table, falling back to the valid source files."""
    if has_table(spark, folder, LANDED_FILES):
        return split_into_chunks(read_table(spark, folder, LANDED_FILES))
    source_files = deduplicate_source_files(read_delivery(spark, folder).files)
    return unpack_csv_chunks(
        only(
            source_files, materialize(compute_digests(source_files).select("file_name"))
        )
    )
