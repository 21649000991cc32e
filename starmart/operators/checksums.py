"""Verify files against a checksum manifest with free-form lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    length,
    lit,
    md5,
    regexp_extract_all,
    sequence,
    transform,
    when,
)

from starmart.functions.measures import zero_if_null
from starmart.operators.joins import lookup_join

# The lookahead also finds digests that overlap inside a longer run of hexadecimal digits.
_MD5_PATTERN = "(?=([0-9a-f]{32}))"


def with_checksums(files: DataFrame) -> DataFrame:
    """Add the md5_hex and size_bytes of `file_bytes`."""
    return files.withColumns(
        {
            "md5_hex": md5("file_bytes"),
            "size_bytes": length("file_bytes").cast("bigint"),
        }
    )


def verify_checksums(checksums: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add `matching_lines` and `is_current` to rows of file_name and md5_hex.

    A line matches if it contains both values at any position. A file is current if exactly one line
    matches. A cross join of lines and files would be quadratic, as would joining on the digest
    alone when many files have identical content. Instead, each line is exploded into its digests
    and candidate file name substrings, which allows an equi-join on both values.
    `checksums` is read twice, so it should be materialized.
    """
    name_ranges = checksums.groupBy("md5_hex", length("file_name").alias("width")).agg(
        F.min("file_name").alias("lowest"), F.max("file_name").alias("highest")
    )
    line, width = col("line_text"), col("width")
    digests = array_distinct(regexp_extract_all(line, lit(_MD5_PATTERN)))
    lines = manifest.withColumn("md5_hex", explode(digests))

    substrings = transform(
        sequence(lit(1), length(line) - width + 1),
        lambda start: line.substr(start, width),
    )
    min_name = col("lowest")
    max_name = col("highest")
    # Most digests belong to a single file, so a direct substring check is enough.
    candidate_names = when(
        min_name != max_name,
        F.filter(substrings, lambda name: name.between(min_name, max_name)),
    ).when(line.contains(min_name), array(min_name))
    matches = (
        lookup_join(lines, name_ranges, "md5_hex")
        .where(length(line) >= width)
        .withColumn("file_name", explode(array_distinct(candidate_names)))
        .groupBy("file_name", "md5_hex")
        .agg(count("*").alias("matching_lines"))
    )
    match_count = zero_if_null("matching_lines")
    return checksums.join(matches, ["file_name", "md5_hex"], "left").withColumns(
        {"matching_lines": match_count, "is_current": match_count == 1}
    )
