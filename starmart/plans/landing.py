"""Sync the landing folder with the publisher's source files."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from starmart.operators.checksums import verify_checksums
from starmart.operators.screening import only, without
from starmart.operators.sizing import fits_broadcast
from starmart.schemas import LANDED_FILES, Table
from starmart.sources.archives import deduplicate_source_files
from starmart.sources.delivery import read_delivery
from starmart.sources.filesystem import FileSystem
from starmart.sources.landing_folder import LandingFolder
from starmart.sources.layouts import ORIGIN_FILES
from starmart.sources.literals import create_empty_df
from starmart.sources.scratch import materialize, new_folder, scratch_scope
from starmart.sources.store import Store
from starmart.sources.tables import read_table

log = logging.getLogger(__name__)

LANDING_REPORT = Table(
    "landing_report",
    {
        "file_name": "string",
        "status": "string",
        "md5_hex": "string",
        "size_bytes": "bigint",
    },
)
FAILURE_STATUSES = ("bad_archive", "hash_invalid")


def _has_checksum() -> Column:
    return ~col("file_name").startswith(ORIGIN_FILES.prefix)


def _find_valid_landed_files(
    folder: LandingFolder, source_files: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Return report rows for the source files whose landed copy matches the manifest checksum.

    The result is materialized before any fetch, because fetching changes the folder's contents.
    """
    spark = source_files.sparkSession
    if not FileSystem(spark, folder.location).exists(folder.location):
        return create_empty_df(spark, LANDING_REPORT)
    fingerprints = materialize(
        folder.fingerprints(source_files.where(_has_checksum())).dropna()
    )
    valid_files = (
        verify_checksums(fingerprints, manifest)
        .where("is_current")
        .withColumn("status", lit("skipped"))
    )
    return materialize(LANDING_REPORT.conform(valid_files))


def _get_files_to_fetch(source_files: DataFrame, skipped_files: DataFrame) -> DataFrame:
    """Exclude the skipped files, usually the majority, without shuffling their contents."""
    if fits_broadcast(skipped_files):
        return without(source_files, skipped_files)
    return only(
        source_files,
        source_files.select("file_name").join(skipped_files, "file_name", "left_anti"),
    )


def refresh_landing(
    store: Store, folder: LandingFolder, source_files: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Fetch and verify each source file, unless its landed copy already matches the manifest.

    The result is also stored as landing_report. For each source file, it has the fingerprint of the
    copy now in the folder and a status:

    skipped       the landed copy was valid and is unchanged
    fetched       the file landed and is valid; origin lists have no checksums and are always fetched
    hash_invalid  the file landed but failed checksum verification against the manifest
    bad_archive   the archive is unreadable or lacks the file; any existing copy is preserved
    """
    status = (
        when(~col("landed"), "bad_archive")
        .when(_has_checksum() & ~col("is_current"), "hash_invalid")
        .otherwise("fetched")
    )
    with scratch_scope(store.spark):
        deduped_files = deduplicate_source_files(source_files)
        skipped_files = _find_valid_landed_files(folder, deduped_files, manifest)
        fetched_files = materialize(
            folder.land(
                _get_files_to_fetch(deduped_files, skipped_files.select("file_name"))
            )
        )
        verified_files = verify_checksums(fetched_files, manifest).withColumn(
            "status", status
        )
        store.replace(
            LANDING_REPORT, skipped_files.union(LANDING_REPORT.conform(verified_files))
        )

    report = store.read(LANDING_REPORT)
    if failure_count := report.where(col("status").isin(*FAILURE_STATUSES)).count():
        log.warning(
            "%d files did not land validly, see %s", failure_count, LANDING_REPORT.name
        )
    return report


def landing_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Sync a landing folder with a delivery, and return each source file's status.

    If `landing` is not given, a new folder is created and seeded from the landed_files table.
    """
    folder = LandingFolder(landing or new_folder(spark, "landing"))
    if not landing:
        folder.fill(read_table(spark, data_dir, LANDED_FILES))
    delivery = read_delivery(spark, data_dir)
    return refresh_landing(
        Store(spark, root), folder, delivery.files, delivery.manifest
    )
