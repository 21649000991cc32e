"""Size-based broadcast and repartitioning decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from starmart.sources.scratch import materialize

STATIC_TABLE_BYTES = 1 << 20
# Stored bytes per aggregation task. A row of a few bytes takes over 100 bytes in a hash table.
TASK_BYTES = 2 << 20
_UNKNOWN_BYTES = (1 << 63) - 1


def estimate_scan_bytes(rows: DataFrame) -> int:
    """Estimate the total stored size of the sources of `rows`, using only plan statistics.

    This is an upper bound for DataFrames built from filters, aggregates and joins on a unique key,
    where Spark's own estimate would multiply the sizes. Unknown sizes are treated as very large.
    """
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether `rows` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_scan_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def materialize_for_size_stats(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame derived from large tables so join planning sees its actual size."""
    return rows if fits_broadcast(rows) else materialize(rows)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a static table unless it exceeds `STATIC_TABLE_BYTES`."""
    return (
        broadcast(table) if estimate_scan_bytes(table) <= STATIC_TABLE_BYTES else table
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def spread_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce small but compute-heavy partitions."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def repartition_by_size(
    rows: DataFrame, *keys: str, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Repartition by `keys` with one partition per `task_bytes` of stored data to bound task size.

    AQE would coalesce partitions by compressed size, which is a poor proxy for memory usage.
    """
    spark = rows.sparkSession
    scan_bytes = estimate_scan_bytes(rows)
    if scan_bytes >= _UNKNOWN_BYTES:
        return spread_out(rows, *keys)
    min_partitions = min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    return rows.repartition(max(min_partitions, scan_bytes // task_bytes + 1), *keys)


def rebalance_for_write(rows: DataFrame, partition_column: str) -> DataFrame:
    """Repartition `rows` so a write partitioned by `partition_column` produces evenly sized files.

    Rebalancing coalesces small partitions and splits skewed ones. It would reduce a small write to
    a single task that writes every file sequentially, so small inputs use a fixed partition count.
    """
    return (
        spread_out(rows, partition_column)
        if fits_broadcast(rows)
        else rows.hint("rebalance", partition_column)
    )
