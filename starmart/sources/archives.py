"""Read source files, published either uncompressed or as an archive `X.zip` containing `X`."""

from __future__ import annotations

import hashlib
import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from itertools import chain
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, left, length, when

from starmart.operators.screening import without
from starmart.operators.sizing import spread_out
from starmart.sources.csv_ranges import read_pieces
from starmart.sources.file_tasks import (
    BLOCK_BYTES,
    blocks_of,
    resolve_arrow_path,
    map_files,
    open_for_reading,
)

ARCHIVE_SUFFIX = ".zip"

# Reads a stream to EOF in blocks of bounded size.
BlockSplitter = Callable[[BinaryIO], Iterator[bytes]]

# A corrupt archive can raise any of these, depending on where the corruption is.
# Encrypted archives raise RuntimeError.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    KeyError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """I/O failure while reading an archive. It does not imply corruption, so tasks retry."""


class _StorageStream:
    """Stream wrapper that raises `StorageError` so read failures aren't mistaken for corruption."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream

    def __getattr__(self, name: str):
        return getattr(self._stream, name)

    def read(self, size: int = -1) -> bytes:
        try:
            return self._stream.read(size)
        except OSError as error:
            raise StorageError(error) from error


def iter_member_blocks(
    archive: BinaryIO, member: str, splitter: BlockSplitter = blocks_of
) -> Iterator[bytes]:
    """Extract one archive member in blocks. Raises `BadZipFile` if it is missing or corrupt."""
    try:
        with zipfile.ZipFile(_StorageStream(archive)) as zip_file, zip_file.open(
            member
        ) as stream:
            yield from splitter(stream)
    except _CORRUPT_ARCHIVE_ERRORS as error:
        raise zipfile.BadZipFile(f"cannot unpack {member}") from error


def iter_content_blocks(
    file: dict, splitter: BlockSplitter = blocks_of
) -> Iterator[bytes]:
    """Yield a file's content from `file_bytes` or `path`, extracting it if `is_archive` is set."""
    in_memory = "file_bytes" in file
    source = (
        io.BytesIO(file["file_bytes"])
        if in_memory
        else open_for_reading(*resolve_arrow_path(file["path"]))
    )
    with source:
        is_archive = file.get("is_archive")
        yield from (
            iter_member_blocks(source, file["file_name"], splitter)
            if is_archive
            else splitter(source)
        )


def deduplicate_source_files(source_files: DataFrame) -> DataFrame:
    """Return one row per source file, keyed by its extracted name, with an `is_archive` flag.

    If a file is published both zipped and uncompressed, the archive takes precedence. These few
    duplicates are identified by name alone to avoid shuffling file contents.
    """
    name = col("file_name")
    is_archive = name.endswith(ARCHIVE_SUFFIX)
    member_name = left(name, length(name) - len(ARCHIVE_SUFFIX))
    archived_names = source_files.where(is_archive).select(member_name)
    duplicate_names = (
        source_files.where(~is_archive).select(name).intersect(archived_names)
    )
    return without(source_files, duplicate_names).withColumns(
        {
            "file_name": when(is_archive, member_name).otherwise(name),
            "is_archive": is_archive,
        }
    )


def _read(
    files: DataFrame, reader: Callable[[dict], Iterator[dict]], output_ddl: str
) -> DataFrame:
    """Apply `reader` to each file, replacing its content with the columns in `output_ddl`."""
    if "file_bytes" not in files.columns:
        files = spread_out(files, "file_name")
    passthrough_schema = files.drop("file_bytes", "path", "is_archive").schema

    def process_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for file in rows:
            yield from (
                {name: file[name] for name in passthrough_schema.names} | result
                for result in reader(file)
            )

    return map_files(
        files, process_partition, f"{passthrough_schema.toDDL()}, {output_ddl}"
    )


def _compute_file_digests(file: dict) -> dict:
    md5 = hashlib.md5(usedforsecurity=False)
    sha256 = hashlib.sha256()
    size = 0
    for block in iter_content_blocks(file):
        md5.update(block)
        sha256.update(block)
        size += len(block)
    return {"md5_hex": md5.hexdigest(), "sha256": sha256.digest(), "size_bytes": size}


def compute_digests(files: DataFrame) -> DataFrame:
    """Compute md5_hex, sha256 and size_bytes of each file's content, skipping invalid archives."""

    def read_digests(file: dict) -> Iterator[dict]:
        with suppress(zipfile.BadZipFile):
            yield _compute_file_digests(file)

    return _read(
        files, read_digests, "md5_hex string, sha256 binary, size_bytes bigint"
    )


def unpack_files(
    files: DataFrame, splitter: BlockSplitter = blocks_of, with_md5: bool = False
) -> DataFrame:
    """Extract valid files into one or more rows each, with block_no and file_bytes.

    `with_md5` adds the whole file's md5_hex to every block, at the cost of reading the file twice.
    """

    def read_blocks(file: dict) -> Iterator[dict]:
        md5_hex = _compute_file_digests(file)["md5_hex"] if with_md5 else None
        blocks = iter_content_blocks(file, splitter)
        for block_no, block in enumerate(chain([next(blocks, b"")], blocks)):
            yield {"md5_hex": md5_hex, "block_no": block_no, "file_bytes": block}

    return _read(
        files, read_blocks, "md5_hex string, block_no bigint, file_bytes binary"
    )


def unpack_csv_chunks(files: DataFrame) -> DataFrame:
    """Split valid CSV files of any size into chunks, each with the header, and repartition them."""
    chunks = unpack_files(files, partial(read_pieces, size=BLOCK_BYTES))
    return chunks.repartition("file_name", "block_no").select("file_name", "file_bytes")
