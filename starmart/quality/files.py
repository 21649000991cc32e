"""Validate the checksums and structure of landed files before staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, count_if, expr

from starmart.operators.checksums import with_checksums, verify_checksums
from starmart.schemas import LANDED_FILES, MANIFEST_LINES
from starmart.sources.archives import compute_digests, deduplicate_source_files
from starmart.sources.csv_files import split_records
from starmart.sources.delivery import read_csv_chunks, read_delivery
from starmart.sources.layouts import ALL_LAYOUTS, open_files
from starmart.sources.scratch import materialize
from starmart.sources.tables import has_table, read_tables


def check_checksums(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each file's md5_hex, number of matching manifest lines, and whether it is current."""
    return verify_checksums(
        materialize(with_checksums(files).select("file_name", "md5_hex")), manifest
    )


def audit_files(chunks: DataFrame) -> DataFrame:
    """Report missing columns and ragged records per CSV file to detect schema drift and truncation.

    Large files should be passed as multiple chunks, each including the header.
    """
    bodies = open_files(chunks, ALL_LAYOUTS).selectExpr(
        "file_name", "missing_columns", "bigint(size(header)) AS header_fields", "text"
    )
    return (
        split_records(bodies)
        .groupBy("file_name", "missing_columns", "header_fields")
        .agg(
            count("record").alias("records"),
            count_if(array_size("fields") != col("header_fields")).alias(
                "ragged_records"
            ),
        )
        .withColumn("is_sound", expr("missing_columns = '' AND ragged_records = 0"))
    )


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify landed files against the publisher's manifest, falling back to the source files."""
    if not has_table(spark, data_dir, LANDED_FILES):
        files, manifest, _ = read_delivery(spark, data_dir)
        return verify_checksums(
            materialize(
                compute_digests(deduplicate_source_files(files)).select(
                    "file_name", "md5_hex"
                )
            ),
            manifest,
        )
    return check_checksums(*read_tables(spark, data_dir, LANDED_FILES, MANIFEST_LINES))


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the header and field counts of each landed file, or of each CSV file in `data_dir`."""
    return audit_files(read_csv_chunks(spark, data_dir))
