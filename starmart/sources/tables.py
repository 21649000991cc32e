"""Readers for input tables, each stored as a `<table>.parquet` file or directory in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.schemas import NATIONAL_NAMES, STATE_NAMES, Table
from starmart.sources.filesystem import FileSystem
from starmart.sources.store import Store


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    return FileSystem(spark, data_dir).exists(table_path(data_dir, table))


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def read_as_stored(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its inferred schema, since the declared one would hide missing columns."""
    return spark.read.parquet(table_path(data_dir, table))


def read_tables(
    spark: SparkSession, data_dir: str, *tables: Table, root: str | None = None
) -> list[DataFrame]:
    """Read each table from the warehouse at `root` if it exists there, else from `data_dir`."""
    stored_dfs = {}
    if root:
        store = Store(spark, root)
        stored_dfs = {
            table.name: store.read(table) for table in tables if store.exists(table)
        }
        if not stored_dfs:
            raise LookupError(
                f"none of {', '.join(table.name for table in tables)} is in {root}"
            )
    return [
        stored_dfs.get(table.name) or read_table(spark, data_dir, table)
        for table in tables
    ]


def read_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the state and national source tables."""
    return read_tables(spark, data_dir, STATE_NAMES, NATIONAL_NAMES)


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream a table's files with its declared schema, about `batch_bytes` per micro-batch."""
    if not has_table(spark, data_dir, table):
        raise FileNotFoundError(table_path(data_dir, table))
    # The file source requires a plain path to be a directory; a glob can also match a single file.
    path_glob = f"{data_dir}/{{{table.name}.parquet}}"
    reader = spark.readStream.schema(table.ddl).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(path_glob)


def union_sources(state_df: DataFrame, national_df: DataFrame) -> DataFrame:
    """Union state and national rows, tagged by `source`. Missing columns are filled with null."""
    return state_df.select(lit("state").alias("source"), "*").unionByName(
        national_df.select(lit("national").alias("source"), "*"),
        allowMissingColumns=True,
    )
