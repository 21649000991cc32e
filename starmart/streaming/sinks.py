"""Sinks that update stored tables from micro-batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by

from starmart.schemas import Table
from starmart.sources.store import MAX_PARTS, Batch, Store


def publish(
    store: Store, table: Table, rows: DataFrame, batch: Batch | None = None
) -> None:
    """Overwrite a table and vacuum old versions so they do not accumulate across batches."""
    store.replace(table, rows, batch)
    store.vacuum(table)


def add_up(
    store: Store, table: Table, keys: Sequence[str], rows: DataFrame, batch: Batch
) -> None:
    """Merge a batch's totals into a small table of running totals."""
    sum_exprs = (
        F.sum(column).alias(column) for column in table.columns if column not in keys
    )
    publish(
        store,
        table,
        store.read(table).unionByName(rows).groupBy(*keys).agg(*sum_exprs),
        batch,
    )


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table for keyed data that is too large to rewrite on every batch.

    Each batch appends its changed rows, and reads return the latest row per key.
    """

    table: Table
    keys: Sequence[str]

    @property
    def stored(self) -> Table:
        return self.table.derive(self.table.name, batch="bigint")

    def read(self, store: Store) -> DataFrame:
        df = store.read(self.stored)
        return (df if store.part_count(self.stored) <= 1 else self._newest(df)).drop(
            "batch"
        )

    def upsert(self, store: Store, changes_df: DataFrame, batch: Batch) -> None:
        """Upsert a batch's changed rows. Expects one row per key."""
        changes_df = self.stored.conform(
            changes_df.withColumn("batch", lit(batch.number))
        )
        if store.part_count(self.stored) < MAX_PARTS:
            store.append(self.stored, changes_df, batch)
        else:
            store.replace(
                self.stored,
                self._newest(store.read(self.stored).union(changes_df)),
                batch,
            )
            store.vacuum(self.stored, keep=MAX_PARTS)

    def _newest(self, rows: DataFrame) -> DataFrame:
        value_cols = [column for column in rows.columns if column not in self.keys]
        latest_exprs = (max_by(column, "batch").alias(column) for column in value_cols)
        return rows.groupBy(*self.keys).agg(*latest_exprs).select(*rows.columns)
