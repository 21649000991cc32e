"""Embed small Python values in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit

from starmart.schemas import Table


def literal(value: list | dict, dtype: str) -> Column:
    """Build an array or map literal of the given SQL type, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(value)), dtype)


def create_literal_df(
    spark: SparkSession, table: Table, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from a few literal rows, so that the optimizer knows it is small."""
    records = [dict(zip(table.columns, row)) for row in rows]
    return table.conform(spark.createDataFrame(pa.Table.from_pylist(records)))


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema. The optimizer prunes it from the plan."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in table.columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs).where("false")
