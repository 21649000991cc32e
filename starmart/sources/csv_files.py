"""Parse CSV content from a binary column into records and fields, inside the JVM.

Spark's CSV reader requires the same column order in all files and cannot split a file with
multiline quoted fields. Deliveries need both, so files are parsed with regular expressions instead:
first into record-aligned chunks, which are repartitioned, and then into records and fields.
The format is RFC 4180 in UTF-8, with LF or CRLF and an optional byte order mark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    decode,
    explode,
    explode_outer,
    is_valid_utf8,
    left,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# A chunk ends at the first record boundary after this many runs. A run is a quoted field or up to
# 64 other characters. Matching runs is several times faster than counting records.
RUNS_PER_CHUNK = 4096

# Possessive quantifiers prevent regex backtracking and recursion on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+[^,\n]*+"
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_HEADER = rf"\A\x{{FEFF}}?+(?:\r?\n)*+({_RECORD})"
_CLOSED_FIELD = rf'(?:{_QUOTED}|(?!")[^,]*+)'
_QUOTED_FIELD_OR_STRAY_QUOTE = rf'(?<![^,\n\x{{FEFF}}]){_QUOTED}|"'


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_QUOTED}\z"), unquoted).otherwise(field)


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _split_and_repartition(files: DataFrame, text: Column, piece: str) -> DataFrame:
    """Split each file's text into one or more chunks using the regex `piece`, then repartition."""
    chunks = regexp_extract_all(text, lit(rf"{piece}|\A"), 0)
    return (
        files.select("*", posexplode(chunks).alias("piece_no", "piece"))
        .drop("file_bytes")
        .repartition("file_name", "piece_no")
    )


def split_into_chunks(files: DataFrame, runs: int = RUNS_PER_CHUNK) -> DataFrame:
    """Split files into CSV chunks, each with the header, so large files are parsed in parallel."""
    content = col("file_bytes").cast("string")
    runs_pattern = rf'(?:[^"]{{1,64}}+|{_QUOTED_FIELD_OR_STRAY_QUOTE}){{1,{runs}}}+'
    record_end_pattern = rf'(?:[^"\n]++|{_QUOTED_FIELD_OR_STRAY_QUOTE})*+\n?+'
    header = when(col("piece_no") > 0, col("header"))
    return (
        files.withColumn("header", regexp_extract(content, _HEADER, 1))
        .transform(_split_and_repartition, content, runs_pattern + record_end_pattern)
        .select(
            "file_name",
            concat_ws("\n", header, "piece").cast("binary").alias("file_bytes"),
        )
    )


def has_broken_quoting(record: Column) -> Column:
    """Check for a quoted field that doesn't end with its closing quote, as in a truncated file."""
    return record.contains('"') & ~record.rlike(
        rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
    )


def split_header(files: DataFrame) -> DataFrame:
    """Split `file_bytes` into `header` (an array of column names) and `text` (the file body)."""
    content = col("content")
    first_record = col("first_record")
    empty_header = array().cast("array<string>")
    return (
        files.withColumn("content", make_valid_utf8(col("file_bytes").cast("string")))
        .withColumn(
            "first_record", _strip_carriage_return(regexp_extract(content, _HEADER, 1))
        )
        .withColumns(
            {
                "header": when(first_record == "", empty_header).otherwise(
                    _split_fields(first_record)
                ),
                "text": regexp_replace(content, _HEADER, ""),
            }
        )
        .drop("file_bytes", "content", "first_record")
    )


def split_records(df: DataFrame) -> DataFrame:
    """Explode `text` into one row per `record`, with its `fields`. Other columns pass through.

    Both are null for an empty line. Empty text counts as an empty line, so every file keeps a row.
    """
    text, line = col("text"), col("line")
    lines = when(
        text.contains('"'), regexp_extract_all(text, lit(rf"({_RECORD})(?:\n|\z)"))
    ).otherwise(split(text, "\n"))
    return (
        df.withColumn("line", explode_outer(lines))
        .withColumn("record", when(~line.isin("", "\r"), _strip_carriage_return(line)))
        .withColumn("fields", _split_fields(col("record")))
        .drop("text", "line")
    )


def split_lines(files: DataFrame, runs: int = RUNS_PER_CHUNK) -> DataFrame:
    """Explode `file_bytes` into one row per non-empty `line`, ignoring CSV quoting.

    Lines are read as Latin-1, which maps bytes to characters one to one, so they compare as bytes.
    Decoding makes several copies, so valid UTF-8 files are split first and decoded per chunk.
    """
    content = col("file_bytes").cast("string")
    is_utf8 = col("is_utf8")
    line = col("line")
    text = when(is_utf8, content).otherwise(decode("file_bytes", "ISO-8859-1"))
    chunk = when(is_utf8, decode("piece", "ISO-8859-1")).otherwise(col("piece"))
    return (
        files.withColumn("is_utf8", is_valid_utf8(content))
        .transform(_split_and_repartition, text, rf"(?s).{{1,{64 * runs}}}+[^\n]*+")
        .withColumn("line", explode(split(chunk, "\n")))
        .where(~line.isin("", "\r"))
        .withColumn("line", _strip_carriage_return(line))
        .drop("is_utf8", "piece_no", "piece")
    )
