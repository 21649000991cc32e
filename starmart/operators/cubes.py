"""Per-item cube aggregation without a separate shuffle for each grouping set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when

from starmart.operators.sizing import repartition_by_size

# Target on-disk bytes per task, counting the input once for each grouping set it is rolled up into.
CUBED_TASK_BYTES = 16 << 20


def cube_per_item(
    rows: DataFrame, item: str, dimensions: Sequence[str], merge: Column
) -> DataFrame:
    """Return one row per item and group in each grouping set, so row counts give distinct items.

    `rolled_up` is the grouping id, and `merge` aggregates a column into one of the same name.
    Rows are pre-aggregated by item and cell, which bounds even the most frequent item by the size
    of the cube, and then partitioned by item. Dimensions are rolled up within each partition from
    last to first, so list the one with the highest cardinality last. Each dimension can double the
    rows in a task, so each halves the target partition size.
    """
    cells = rows.groupBy(item, *dimensions).agg(merge)
    cells = repartition_by_size(
        cells, item, task_bytes=CUBED_TASK_BYTES >> len(dimensions)
    )
    cells = cells.withColumn("rolled_up", lit(0).cast("bigint"))
    for bit, dimension in enumerate(reversed(dimensions)):
        cells = (
            cells.withColumn("_over_all", explode(lit([0, 1 << bit])))
            .withColumn(dimension, when(col("_over_all") == 0, col(dimension)))
            .withColumn("rolled_up", expr("rolled_up + _over_all"))
            .groupBy(item, "rolled_up", *dimensions)
            .agg(merge)
        )
    return cells
