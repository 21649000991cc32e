"""Publish all dashboard tables after a load."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from starmart.marts.cube import CUBE, publish_cube
from starmart.marts.dashboard import EXTRACT, publish_extract
from starmart.marts.maps import state_births, state_favourites
from starmart.marts.timelines import gapless_series, yearly_births, yearly_leaders
from starmart.plans.warehouse import Warehouse
from starmart.progress import step
from starmart.schemas import Table
from starmart.sources.filesystem import FileSystem
from starmart.sources.scratch import scratch_scope

CHARTS = {
    "births_by_state": state_births,
    "top_names_by_state": state_favourites,
    "births_over_time": yearly_births,
    "trending_names": yearly_leaders,
    "name_time_series": gapless_series,
}


def publish_dashboard(warehouse: Warehouse) -> dict[str, str]:
    """Replace the extract, the cube and each chart's table.

    Returns each table's directory, which contains plain Parquet that any tool can read.
    """
    tables = [EXTRACT, CUBE]
    with step(warehouse.spark, "publish the extract and the cube"), scratch_scope(
        warehouse.spark
    ):
        publish_extract(warehouse)
        publish_cube(warehouse)
    for name, build_chart in CHARTS.items():
        with step(warehouse.spark, f"publish {name}"), scratch_scope(warehouse.spark):
            chart_df = build_chart(warehouse.star())
            tables.append(Table(name, dict(chart_df.dtypes)))
            warehouse.replace(tables[-1], chart_df)
    return {table.name: path for table in tables for path in warehouse.folders(table)}


def register_views(
    spark: SparkSession, database: str, table_paths: Mapping[str, str]
) -> None:
    """Register published tables as permanent views in the session catalog, for SQL clients.

    Each publish writes to new directories, and replacing a view switches its readers over at once.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name, path in table_paths.items():
        view = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
        location = _quote_identifier(FileSystem(spark, path).qualified(path))
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{location}")


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"
