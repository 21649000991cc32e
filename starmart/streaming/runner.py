"""Run streaming queries that write to stored tables with exactly-once semantics.

Spark replays the last batch on restart. Handlers pass their `Batch` to each write, so tables skip
batches that are already committed. No watermarks are used, since late data is always accepted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.store import Batch, Store

# Keep unbounded streaming state off the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Batch], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the stream `name`, with its checkpoint under the store's root.

    `every` is the trigger interval, such as "1 minute". If omitted, the query processes available
    data and stops. Each batch is materialized, so `process_batch` can read it more than once.
    """
    spark = store.spark

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(materialize(batch_df, spark), Batch(name, batch_id))

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(on_batch)
    )
    # A streaming query copies the session config at startup.
    with _temporary_conf_defaults(
        spark, ROCKSDB_STATE_SETTINGS if output_mode == "update" else {}
    ):
        return writer.start()
