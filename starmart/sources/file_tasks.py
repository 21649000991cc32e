"""Process files inside Spark tasks, one row at a time and in bounded memory."""

from __future__ import annotations

import io
import os
import re
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20


def map_files(
    files: DataFrame,
    func: Callable[[Iterator[dict]], Iterator[dict]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each partition's rows. Every output row must include file_name.

    Output is buffered and flushed when its file_name and file_bytes values reach `BLOCK_BYTES`.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            buffered_bytes += len(result["file_name"]) + len(
                result.get("file_bytes", b"")
            )
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return files.mapInArrow(process_batches, schema)


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Convert a location from `FileSystem.resolved` to an Arrow file system and path."""
    if re.match(r"(?!file:)\w+://", location):
        return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
    return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:/+", "/", location))


def open_for_reading(filesystem: fs.FileSystem, path: str) -> BinaryIO:
    return io.BufferedReader(filesystem.open_input_file(path))


def blocks_of(stream: BinaryIO) -> Iterator[bytes]:
    while block := stream.read(BLOCK_BYTES):
        yield block


def line_blocks_of(stream: BinaryIO) -> Iterator[bytes]:
    """Yield blocks aligned to line boundaries."""
    return (block + stream.readline() for block in blocks_of(stream))
