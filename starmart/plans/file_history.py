"""Diff a new delivery against the landed files, and archive and restore file versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, sha2, to_timestamp_ntz, unhex

from starmart.functions.measures import zero_if_null, total
from starmart.operators.ranking import top_n_per_group
from starmart.operators.screening import only
from starmart.schemas import Table
from starmart.sources.archives import (
    compute_digests,
    deduplicate_source_files,
    unpack_files,
)
from starmart.sources.csv_files import split_lines
from starmart.sources.delivery import read_delivery, read_landed
from starmart.sources.file_tasks import BLOCK_BYTES, line_blocks_of
from starmart.sources.landing_folder import LandingFolder
from starmart.sources.scratch import materialize, new_folder, scratch_scope
from starmart.sources.store import Store

VERSION_KEY = ["file_name", "md5_hex"]
ARCHIVED_BYTES = Table(
    "archived_bytes",
    {
        "file_name": "string",
        "md5_hex": "string",
        "block_no": "bigint",
        "file_bytes": "binary",
    },
)
ARCHIVED_VERSIONS = Table(
    "archived_versions",
    {
        "file_name": "string",
        "md5_hex": "string",
        "size_bytes": "bigint",
        "first_seen": "timestamp_ntz",
        "is_latest": "boolean",
    },
)


def compare_lines(source_files: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Count the lines added and removed in each 'new' or 'changed' source file.

    Versions are compared as multisets of non-empty lines, so a reordered file is 'changed' with
    both counts at zero. Digests are compared first, and only files that differ are split into lines.
    """
    deduped_files = deduplicate_source_files(source_files)
    landed_digests = landed_files.select(
        "file_name", unhex(sha2("file_bytes", 256)).alias("before")
    )
    changed_files = materialize(
        compute_digests(deduped_files)
        .join(landed_digests, "file_name", "left")
        .where("NOT sha256 <=> before")
        .selectExpr("file_name", "if(before IS NULL, 'new', 'changed') AS change_kind")
    )
    new_files, old_files = (
        only(df, changed_files.select("file_name"))
        for df in (deduped_files, landed_files)
    )
    signed_blocks = (
        unpack_files(new_files, line_blocks_of)
        .select("file_name", "file_bytes", lit(1).alias("sign"))
        .union(old_files.select("file_name", "file_bytes", lit(-1)))
    )
    count_diff = col("surplus")
    line_counts = (
        split_lines(signed_blocks)
        .groupBy("file_name", "line")
        .agg(F.sum("sign").alias("surplus"))
        .groupBy("file_name")
        .agg(
            total("surplus", count_diff > 0).alias("more"),
            total("surplus", count_diff < 0).alias("fewer"),
        )
    )
    return changed_files.join(line_counts, "file_name", "left").select(
        "file_name",
        "change_kind",
        zero_if_null("more").alias("lines_added"),
        (-zero_if_null("fewer")).alias("lines_removed"),
    )


def _get_unarchived_blocks(
    files: DataFrame, versions: DataFrame, archived_keys: DataFrame
) -> DataFrame:
    """Return the blocks of the files whose `versions` are not in `archived_keys`."""
    unarchived_names = versions.join(archived_keys, VERSION_KEY, "left_anti").select(
        "file_name"
    )
    return ARCHIVED_BYTES.conform(
        unpack_files(only(files, unarchived_names), with_md5=True)
    )


def archive_versions(
    store: Store, source_files: DataFrame, landed_files: DataFrame
) -> DataFrame:
    """Archive each version of the source and landed files, and return the archive index.

    File contents are append-only, and each version is stored once. A file's latest version is, in
    order of precedence, the source version, the landed version, or the previous latest version.
    """
    store.create(ARCHIVED_BYTES, ARCHIVED_VERSIONS)
    with scratch_scope(store.spark):
        deduped_files = deduplicate_source_files(source_files)
        source_digests, landed_digests = (
            materialize(compute_digests(df)) for df in (deduped_files, landed_files)
        )
        archived_keys = store.read(ARCHIVED_BYTES).select(VERSION_KEY)
        new_blocks = _get_unarchived_blocks(
            deduped_files, source_digests, archived_keys
        ).union(
            _get_unarchived_blocks(
                landed_files,
                landed_digests,
                archived_keys.union(source_digests.select(VERSION_KEY)),
            )
        )

        version_columns = [*VERSION_KEY, "size_bytes"]
        all_versions = (
            store.read(ARCHIVED_VERSIONS)
            .select(
                *version_columns,
                "first_seen",
                col("is_latest").cast("int").alias("recency"),
            )
            .union(landed_digests.select(*version_columns, "landed_at", lit(2)))
            .union(source_digests.select(*version_columns, "published_at", lit(3)))
        )
        index = (
            all_versions.repartition("file_name")
            .groupBy(*version_columns)
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("recency").alias("recency"),
            )
            .withColumn(
                "is_latest",
                expr("recency = max(recency) OVER (PARTITION BY file_name)"),
            )
        )
        store.append(ARCHIVED_BYTES, new_blocks)
        store.replace(ARCHIVED_VERSIONS, index)
    return store.read(ARCHIVED_VERSIONS)


def restore_versions(
    store: Store, folder: LandingFolder, as_of: datetime | None = None
) -> DataFrame:
    """Restore archived files to a folder, and return the fingerprints read back from it.

    Restores each file's latest version or, given `as_of`, the newest one first seen by that time.
    """
    versions = store.read(ARCHIVED_VERSIONS)
    if as_of is None:
        selected_versions = versions.where("is_latest")
    else:
        eligible_versions = versions.where(
            col("first_seen") <= to_timestamp_ntz(lit(as_of.isoformat()))
        )
        selected_versions = top_n_per_group(
            eligible_versions, ["file_name"], [desc("first_seen"), "md5_hex"], 1
        )
    is_small = col("size_bytes") <= BLOCK_BYTES
    small_files, large_file_blocks = (
        only(
            store.read(ARCHIVED_BYTES),
            selected_versions.where(size_predicate).select(VERSION_KEY),
        )
        for size_predicate in (is_small, ~is_small)
    )
    return folder.fill(small_files).union(folder.fill_from_blocks(large_file_blocks))


def _read_source_and_landed_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_delivery(spark, data_dir).files, read_landed(spark, data_dir)


def file_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that need restaging, with the number of lines added and removed."""
    return compare_lines(*_read_source_and_landed_files(spark, data_dir))


def file_version_archive(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Archive the source and landed files, and return all archived versions."""
    return archive_versions(
        Store(spark, root), *_read_source_and_landed_files(spark, data_dir)
    )


def file_version_restore(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Verify the backup by updating the archive and rebuilding a landing folder from it alone."""
    store = Store(spark, root)
    archive_versions(store, *_read_source_and_landed_files(spark, data_dir))
    return restore_versions(
        store, LandingFolder(landing or new_folder(spark, "landing"))
    )
