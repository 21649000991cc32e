"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a path that it is reading, and a failed append leaves partial output behind.
Each write therefore goes to its own directory, and is then committed by publishing a small version
file that lists the table's directories:

    <root>/<table>/part=<random>/...parquet
    <root>/_versions/<table>/<number>.json

A failed job leaves the previous version intact. Concurrent writes to a table are not supported.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import Table
from starmart.sources.filesystem import FileSystem
from starmart.sources.literals import create_empty_df
from starmart.sources.scratch import new_folder

log = logging.getLogger(__name__)

# Number of parts a table can accumulate before the recent ones are compacted.
MAX_PARTS = 16


class Batch(NamedTuple):
    """Micro-batch identifier, used to make table writes idempotent on replay."""

    stream: str
    number: int


class Part(NamedTuple):
    """A set of Parquet files in a table, with the filters that select its live rows.

    A row is live if it satisfies the SQL predicate `visible` and matches no delete mask. Each mask
    is a column name and the path of Parquet data listing that column's deleted values.
    """

    path: str
    adopted: bool = False
    visible: str = "true"
    masks: tuple[tuple[str, str], ...] = ()


@dataclass(frozen=True)
class Version:
    """Metadata for a table snapshot. Empty `columns` means the table does not exist.

    `batches` maps each stream to its last committed batch number. Only the last part can contain
    surrogate keys above `id_floor`.
    """

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    defaults: dict[str, str | None] = field(default_factory=dict)
    parts: tuple[Part, ...] = ()
    batches: dict[str, int] = field(default_factory=dict)
    id_floor: int = 0

    @property
    def paths(self) -> set[str]:
        mask_paths = {path for part in self.parts for _, path in part.masks}
        return mask_paths | {part.path for part in self.parts}


class Store:
    """Table store under `root` or a new scratch directory. Only deletes data it wrote itself."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_folder(spark, "warehouse")
        self._files = FileSystem(spark, self.root)
        self._latest: dict[str, Version] = defaultdict(Version)
        self._frames: dict[str, DataFrame] = {}
        self._last_ids: dict[str, int] = {}
        self._own_folders: set[str] = set()
        self._own_parts: dict[str, list[str]] = defaultdict(list)

    def exists(self, table: Table) -> bool:
        return bool(self._version(table).columns)

    def tables(self) -> list[Table]:
        """List the existing tables with their stored schemas."""
        versions = {name: self._version(Table(name, {})) for name in self._names()}
        return [
            Table(name, version.columns)
            for name, version in versions.items()
            if version.columns
        ]

    def folders(self, table: Table) -> list[str]:
        """Return the data paths of the table's current version."""
        return [self._location(table, part) for part in self._version(table).parts]

    def part_count(self, table: Table) -> int:
        return len(self._version(table).parts)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame."""
        if not self.exists(table):
            raise LookupError(f"no table {table.name} in {self.root}")
        if table.name not in self._frames:
            self._frames[table.name] = self._scan(table, self._latest[table.name].parts)
        return self._frames[table.name]

    def last_id(self, table: Table) -> int:
        """Return the surrogate key high-water mark, scanning only the table's latest part."""
        version = self._version(table)
        if table.name not in self._last_ids:
            last_part = version.parts[-1:]
            max_id = (
                last_part
                and self._scan(table, last_part).agg(F.max(table.identity)).first()[0]
            )
            self._last_ids[table.name] = max(version.id_floor, max_id or 0)
        return self._last_ids[table.name]

    def last_batch(self, table: Table, stream_name: str) -> int:
        """Return the last batch number that a stream committed to the table, or -1 if none."""
        return self._version(table).batches.get(stream_name, -1)

    def changes(self, table: Table) -> DataFrame:
        """Return a stream that emits one row per committed version of the table."""
        return self.spark.readStream.text(f"{self.root}/_versions/{table.name}/*.json")

    def create(self, *tables: Table) -> None:
        """Create each missing table as an empty table with its declared schema."""
        for table in tables:
            if not self.exists(table):
                self._commit(table, ())

    def adopt(self, table: Table, path: str) -> None:
        """Initialize an unwritten table by registering existing Parquet data in place."""
        if self.part_count(table):
            return
        fs = FileSystem(self.spark, path)
        if fs.exists(path):
            self._commit(table, (Part(fs.qualified(path), adopted=True),))
        elif not self.exists(table):
            raise FileNotFoundError(path)

    def append(self, table: Table, df: DataFrame, batch: Batch | None = None) -> None:
        self._commit(table, self._version(table).parts, df, batch)

    def replace(self, table: Table, df: DataFrame, batch: Batch | None = None) -> None:
        self._commit(table, (), df, batch)

    def replace_where(self, table: Table, condition: str, df: DataFrame) -> None:
        """Replace the rows matching a SQL condition with `df`, without rewriting other rows."""
        filtered_parts = tuple(
            part._replace(visible=f"{part.visible} AND ({condition}) IS NOT TRUE")
            for part in self._version(table).parts
        )
        self._commit(table, filtered_parts, df)

    def replace_keys(
        self,
        table: Table,
        keys_df: DataFrame,
        df: DataFrame,
        batch: Batch | None = None,
    ) -> None:
        """Replace the rows whose key is in the single-column `keys_df` with `df`.

        Other rows are not rewritten. The old rows are filtered out on read until compaction.
        """
        mask = self._write_mask(table, keys_df)
        parts = (
            part._replace(masks=(*part.masks, mask))
            for part in self._version(table).parts
        )
        self._commit(table, tuple(parts), df, batch)

    def merge_recent(
        self, table: Table, layout_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact the most recent parts once the table has more than `MAX_PARTS`.

        Compaction starts at the first part no larger than all later parts combined, or else covers
        the last two. A row is thus normally rewritten only when its part doubles in size, and the
        part count stays low.
        """
        parts = self._version(table).parts
        if len(parts) <= MAX_PARTS:
            return
        sizes = [
            FileSystem(self.spark, path).size(path) for path in self.folders(table)
        ]
        start_idx = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
        )
        retained_parts = []
        for part in parts[:start_idx]:
            mask_dfs = self._masked(table, part.masks).values()
            masks = (
                self._write_mask(table, keys_df.distinct()) for keys_df in mask_dfs
            )
            retained_parts.append(part._replace(masks=tuple(masks)))
        df = self._scan(table, parts[start_idx:])
        self._commit(
            table,
            tuple(retained_parts),
            layout_fn(df) if layout_fn else df.hint("rebalance"),
        )
        self.vacuum(table, keep=2 * MAX_PARTS)

    def drop(self, table: Table) -> None:
        """Drop a table if it exists, and remove the data that this store wrote for it."""
        if self.exists(table):
            self._publish(table, Version(self._latest[table.name].number + 1))
            log.info("dropped %s", table.name)
        self.vacuum(table, keep=0)
        if self._folder(table) in self._own_folders:
            self._files.remove_if_empty(self._folder(table))

    def vacuum(self, table: Table, keep: int = 2) -> None:
        """Delete superseded parts written by this store.

        The latest `keep` are retained because readers may still be using them.
        """
        live_paths = self._version(table).paths
        superseded = [
            path for path in self._own_parts[table.name] if path not in live_paths
        ]
        for path in superseded[: max(len(superseded) - keep, 0)]:
            self._files.remove(f"{self._folder(table)}/{path}")
            self._own_parts[table.name].remove(path)

    def leftovers(self) -> list[str]:
        """List orphaned data directories, for cleanup under the owner's retention policy."""
        orphaned_paths = []
        for name in self._names():
            table = Table(name, {})
            live_paths = self._version(table).paths
            all_paths = set(self._files.names_in(self._folder(table)))
            orphaned_paths += [
                f"{self._folder(table)}/{path}" for path in all_paths - live_paths
            ]
        return sorted(orphaned_paths)

    def _names(self) -> list[str]:
        return sorted(self._files.names_in(f"{self.root}/_versions"))

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def _location(self, table: Table, part: Part) -> str:
        return part.path if part.adopted else f"{self._folder(table)}/{part.path}"

    def _version_file(self, table: Table, number: int) -> str:
        return f"{self.root}/_versions/{table.name}/{number:09d}.json"

    def _version(self, table: Table) -> Version:
        """Find the latest committed version by exponential search from the cached version."""
        number, step = self._latest[table.name].number, 1
        while step:
            if self._files.exists(self._version_file(table, number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > self._latest[table.name].number:
            metadata = json.loads(
                self._files.read_text(self._version_file(table, number))
            )
            parts = (Part(*part) for part in metadata["parts"])
            metadata["parts"] = tuple(
                part._replace(masks=tuple(map(tuple, part.masks))) for part in parts
            )
            self._remember(table, Version(**metadata))
        return self._latest[table.name]

    def _remember(self, table: Table, version: Version) -> None:
        self._latest[table.name] = version
        self._frames.pop(table.name, None)
        self._last_ids.pop(table.name, None)

    def _publish(self, table: Table, version: Version) -> None:
        path = self._version_file(table, version.number)
        self._files.publish_text(path, json.dumps(asdict(version)))
        self._remember(table, version)

    def _commit(
        self,
        table: Table,
        parts: tuple[Part, ...],
        df: DataFrame | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Commit a version containing `parts`, plus a new part for `df` if provided."""
        previous = self._version(table)
        if batch and previous.batches.get(batch.stream, -1) >= batch.number:
            return
        id_floor = self.last_id(table) if table.identity else 0
        if df is not None:
            parts = (*parts, self._write(table, df))
        batches = previous.batches | ({batch.stream: batch.number} if batch else {})
        number = previous.number + 1
        columns = dict(table.columns)
        defaults = dict(table.defaults)
        self._publish(
            table, Version(number, columns, defaults, parts, batches, id_floor)
        )
        log.info("published version %d of %s", number, table.name)

    def _write(self, table: Table, df: DataFrame) -> Part:
        table_dir = self._folder(table)
        path = f"part=p{uuid.uuid4().hex}"
        if not self._files.exists(table_dir):
            self._own_folders.add(table_dir)
        self._own_parts[table.name].append(path)
        table.conform(df).write.parquet(
            f"{table_dir}/{path}", partitionBy=table.partition_by
        )
        return Part(path)

    def _write_mask(self, table: Table, keys_df: DataFrame) -> tuple[str, str]:
        (column,) = keys_df.columns
        return (
            column,
            self._write(
                Table(table.name, {column: table.columns[column]}), keys_df
            ).path,
        )

    def _masked(
        self, table: Table, masks: tuple[tuple[str, str], ...]
    ) -> dict[str, DataFrame]:
        """Read delete masks into one DataFrame of deleted keys per column."""
        paths_by_column = defaultdict(list)
        for column, path in masks:
            paths_by_column[column].append(f"{self._folder(table)}/{path}")
        return {
            column: self.spark.read.schema(f"{column} {table.columns[column]}").parquet(
                *paths
            )
            for column, paths in paths_by_column.items()
        }

    def _scan(self, table: Table, parts: tuple[Part, ...]) -> DataFrame:
        """Read parts, combining those with the same read options and filters into one scan."""
        scan_groups = defaultdict(list)
        for part in parts:
            scan_groups[part.adopted, part.visible, part.masks].append(
                self._location(table, part)
            )
        dfs = []
        for (adopted, predicate, masks), paths in scan_groups.items():
            options = {} if adopted else {"basePath": self._folder(table)}
            df = self.spark.read.schema(table.ddl).options(**options).parquet(*paths)
            for column, keys_df in self._masked(table, masks).items():
                df = df.join(keys_df, column, "left_anti")
            dfs.append(df.where(predicate).selectExpr(*table.columns))
        return (
            reduce(DataFrame.union, dfs) if dfs else create_empty_df(self.spark, table)
        )
