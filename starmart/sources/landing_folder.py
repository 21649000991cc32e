"""The landing folder: extracted files on shared storage, written and read by executors.

Tasks access files by name, so the folder is never listed. Files are streamed in blocks, so they
can be of any size.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    some,
)

from starmart.operators.sizing import spread_out
from starmart.sources.archives import iter_content_blocks
from starmart.sources.csv_ranges import (
    closes_quotes,
    ends_in_quotes,
    read_lines,
    read_range,
)
from starmart.sources.file_tasks import (
    blocks_of,
    resolve_arrow_path,
    map_files,
    open_for_reading,
)
from starmart.sources.filesystem import FileSystem
from starmart.sources.scratch import materialize

RANGE_BYTES = 8 << 20
# Maximum file name length on common file systems.
MAX_NAME_BYTES = 255


class _FolderHandle:
    """Executor-side handle for the landing folder."""

    def __init__(self, location: str):
        self.files, self.path = resolve_arrow_path(location)

    def path_of(self, file_name: str) -> str:
        """Return a file's path, escaping the publisher-supplied name to prevent path traversal."""
        escaped = re.sub(r"^\.", "%2E", quote(file_name, safe="")) or "%"
        if len(escaped) > MAX_NAME_BYTES:
            escaped = (
                f"{escaped[:100]}+{hashlib.sha256(file_name.encode()).hexdigest()}"
            )
        return f"{self.path}/{escaped}"

    def open(self, file_name: str) -> BinaryIO:
        return open_for_reading(self.files, self.path_of(file_name))

    def write(self, file_name: str, blocks: Iterable[bytes]) -> None:
        """Write to a temporary file and rename it, so a failure leaves any existing copy intact."""
        temp_path = f"{self.path}/.{uuid.uuid4().hex}.draft"
        stream = self.files.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                for block in blocks:
                    stream.write(block)
        except Exception:
            self.files.delete_file(temp_path)
            raise
        self.files.move(temp_path, self.path_of(file_name))


def _compute_checksum(folder: _FolderHandle, file: dict) -> dict:
    digest = hashlib.md5(usedforsecurity=False)
    size = 0
    try:
        with folder.open(file["file_name"]) as stream:
            for block in blocks_of(stream):
                digest.update(block)
                size += len(block)
    except FileNotFoundError:
        return {}
    return {"md5_hex": digest.hexdigest(), "size_bytes": size}


def _fetch_file(folder: _FolderHandle, offer: dict) -> dict:
    try:
        folder.write(offer["file_name"], iter_content_blocks(offer))
        landed = True
    except zipfile.BadZipFile:
        landed = False
    return {"landed": landed, **_compute_checksum(folder, offer)}


def _scan(size: int, folder: _FolderHandle, span: dict) -> dict:
    """Return a range's final quote state for each initial state, and whether it closes a quote."""
    with folder.open(span["file_name"]) as stream:
        _, lines = read_lines(stream, span["start"], size)
    return {
        "start": span["start"],
        "from_outside": ends_in_quotes(lines, False),
        "from_inside": ends_in_quotes(lines, True),
        "closes": closes_quotes(lines),
    }


def _with_quote_state(scans: DataFrame) -> DataFrame:
    """Propagate the quote state across each file's ranges.

    A range that ends in the same state regardless of how it starts resets the state. Any other
    range preserves or toggles it.
    """
    file_window = Window.partitionBy("file_name").orderBy("start")
    reverse_window = Window.partitionBy("file_name").orderBy(desc("start"))
    since_reset_window = Window.partitionBy("file_name", "settled").orderBy("start")
    return (
        scans.withColumn(
            "settled", count_if(expr("from_outside = from_inside")).over(file_window)
        )
        .withColumn(
            "ends_inside", count_if("from_outside").over(since_reset_window) % 2 == 1
        )
        .withColumn("closes", some("closes").over(reverse_window))
        .withColumn(
            "in_quotes", lag("ends_inside", 1, False).over(file_window) & col("closes")
        )
        .withColumn("closes_later", lead("closes", 1, False).over(file_window))
    )


def _load_range(size: int, folder: _FolderHandle, span: dict) -> dict:
    with folder.open(span["file_name"]) as stream:
        quote_state = span["in_quotes"], span["closes_later"]
        return {"file_bytes": read_range(stream, span["start"], size, *quote_state)}


class LandingFolder:
    """A folder accessible to all executors. Paths without a scheme use the default file system."""

    def __init__(self, location: str):
        self.location = location

    def fingerprints(self, files: DataFrame) -> DataFrame:
        """Return md5_hex and size_bytes of each file_name's landed copy, or nulls if missing."""
        names = spread_out(files.select("file_name"), "file_name")
        return self._for_each(
            names, _compute_checksum, "md5_hex string, size_bytes bigint"
        )

    def land(self, files: DataFrame) -> DataFrame:
        """Extract source files into the folder when the result is evaluated. This is idempotent.

        Content is read from file_bytes if present, otherwise from `path`. Returns file_name, a
        `landed` flag, and the fingerprint of the copy that is in the folder afterwards.
        """
        if "file_bytes" in files.columns:
            files = files.select("file_name", "is_archive", "file_bytes")
        else:
            files = spread_out(
                files.select("file_name", "is_archive", "path"), "file_name"
            )
        return self._for_each(
            files, _fetch_file, "landed boolean, md5_hex string, size_bytes bigint"
        )

    def fill(self, files: DataFrame) -> DataFrame:
        """Eagerly write extracted files to the folder and return the copies' fingerprints."""
        return materialize(
            self.land(files.withColumn("is_archive", lit(False))).drop("landed")
        )

    def fill_from_blocks(self, blocks: DataFrame) -> DataFrame:
        """Like `fill`, for files split across multiple rows and ordered by block_no."""
        location = self._for_tasks(blocks.sparkSession)

        def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
            folder = _FolderHandle(location)
            for file, file_rows in groupby(
                rows, lambda row: {"file_name": row["file_name"]}
            ):
                folder.write(
                    file["file_name"], (row["file_bytes"] for row in file_rows)
                )
                yield file | _compute_checksum(folder, file)

        sorted_blocks = blocks.repartition("file_name").sortWithinPartitions(
            "file_name", "block_no"
        )
        output_ddl = "file_name string, md5_hex string, size_bytes bigint"
        return materialize(map_files(sorted_blocks, write_partition, output_ddl))

    def read_csv(self, files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
        """Read landed CSV files as file_name and file_bytes, given their file_name and size_bytes.

        Large files are read in parallel, one row per byte range, each with the header and complete
        records. A first pass over these files determines which ranges start inside a quoted field.
        """
        size = lit(range_bytes).cast("bigint")
        is_large = col("size_bytes") > size
        offsets = explode(sequence(lit(0), col("size_bytes") - 1, size)).alias("start")
        large_file_ranges = files.where(is_large).select("file_name", offsets)
        ranges = files.where(~is_large).selectExpr(
            "file_name", "0L AS start", "false AS in_quotes", "false AS closes_later"
        )
        if not large_file_ranges.isEmpty():
            scans = self._for_each(
                spread_out(large_file_ranges),
                partial(_scan, range_bytes),
                "start bigint, from_outside boolean, from_inside boolean, closes boolean",
            )
            ranges = ranges.union(_with_quote_state(scans).select(ranges.columns))
        load_range = partial(_load_range, range_bytes)
        return self._for_each(spread_out(ranges), load_range, "file_bytes binary")

    def _for_tasks(self, spark: SparkSession) -> str:
        """Create the folder on Spark's file system and return its resolved URI for executors."""
        filesystem = FileSystem(spark, self.location)
        filesystem.make_folder(self.location)
        return filesystem.resolved(self.location)

    def _for_each(
        self,
        files: DataFrame,
        func: Callable[[_FolderHandle, dict], dict],
        output_ddl: str,
    ) -> DataFrame:
        """Apply `func` to each row and return file_name plus the columns in `output_ddl`."""
        location = self._for_tasks(files.sparkSession)

        def process_partition(rows: Iterator[dict]) -> Iterator[dict]:
            folder = _FolderHandle(location)
            for row in rows:
                yield {"file_name": row["file_name"], **func(folder, row)}

        return map_files(files, process_partition, f"file_name string, {output_ddl}")
