"""Run ad hoc SQL queries against the warehouse."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import STAR_TABLES, SchemaError, Table
from starmart.sources.store import Store
from starmart.star import Star

# Pre-aggregate facts by dimension member so that skewed keys contribute few rows to the join.
MEMBERS_BY_ORIGIN_SQL = """
WITH member_births AS (
    SELECT name_id, gender_id, state_id, sum(births) AS births
    FROM f_name_counts
    GROUP BY name_id, gender_id, state_id
)
SELECT origin, gender,
       count(DISTINCT name_id) AS members,
       count(DISTINCT nullif(state_id, 0)) AS states,
       sum(births) AS births
FROM member_births
JOIN d_states USING (state_id)
JOIN d_genders USING (gender_id)
JOIN d_names USING (name_id)
GROUP BY origin, gender
"""


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    text: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register `tables` as read-only temporary views and run one SQL statement.

    `parameters` binds `:name` markers. Empty results keep their schema, non-query statements
    execute eagerly, and errors propagate to the caller.
    """
    for name, df in tables.items():
        # Spark allows INSERT into a view over a plain file scan; the projection makes it read-only.
        df.select(df.columns).createOrReplaceTempView(name)
    return spark.sql(text, dict(parameters or {}))


def query_store(
    store: Store, text: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL against any of a store's star schema, quarantine, report or mart tables."""
    # Reading a table triggers a file listing, so only read tables whose names appear in the query.
    referenced_tables = [
        table for table in store.tables() if table.name in text.lower()
    ]
    return run_sql(
        store.spark,
        {table.name: store.read(table) for table in referenced_tables},
        text,
        parameters,
    )


def store_result(store: Store, name: str, result: DataFrame) -> DataFrame:
    """Overwrite the table `name` with `result` and return the stored table.

    `result` may be derived from the table it overwrites. Star schema tables keep their declared
    schema and layout; any other table uses the schema of `result`.
    """
    if invalid_names := [
        identifier
        for identifier in (name, *result.columns)
        if not re.fullmatch("[a-z][a-z0-9_]*", identifier)
    ]:
        raise SchemaError(f"not a plain lower-case name: {', '.join(invalid_names)}")
    table = next(
        (star_table for star_table in STAR_TABLES if star_table.name == name),
        Table(name, dict(result.dtypes)),
    )
    store.replace(table, result)
    return store.read(table)


def sql_report(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    text: str = MEMBERS_BY_ORIGIN_SQL,
) -> DataFrame:
    """Run SQL against the star schema. The default query summarizes by origin and gender."""
    return run_sql(spark, Star.read(spark, data_dir, root).by_name(), text)
