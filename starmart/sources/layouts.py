"""Define the source CSV file layouts and parse their records into typed rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    get,
    lit,
    size,
    when,
)

from starmart.functions.text import null_if_token, strict_integer
from starmart.schemas import RAW_NATIONAL, RAW_ORIGINS, RAW_STATE, Table
from starmart.sources.csv_files import has_broken_quoting, split_header, split_records
from starmart.sources.literals import literal

# Maps each column to its header name in the source files.
HEADER_NAMES = {
    "row_id": "Id",
    "first_name": "Name",
    "birth_year": "Year",
    "gender": "Gender",
    "state_code": "State",
    "births": "Count",
    "meaning": "Meaning",
}
MISSING_COLUMNS = "missing_columns"
_BY_SOURCE = "map<string, string>"


@dataclass(frozen=True)
class Layout:
    """A CSV layout: the file name `prefix`, required columns (`needed`) and `staging` table.

    Supporting a new file type only requires a layout with its own table and `headings`.
    """

    source: str
    prefix: str
    staging: Table
    needed: tuple[str, ...]
    headings: Mapping[str, str] = field(default_factory=HEADER_NAMES.copy)

    def not_needing(self, column: str) -> Layout:
        """Return a copy in which `column` is optional, so it is null when missing or malformed."""
        return replace(
            self, needed=tuple(name for name in self.needed if name != column)
        )


STATE_FILES = Layout(
    "state",
    "StateNames",
    RAW_STATE,
    ("row_id", "first_name", "birth_year", "gender", "state_code", "births"),
)
NATIONAL_FILES = Layout(
    "national",
    "NationalNames",
    RAW_NATIONAL,
    ("row_id", "first_name", "birth_year", "gender", "births"),
)
ORIGIN_FILES = Layout("origin", "data", RAW_ORIGINS, ("first_name",))
ALL_LAYOUTS = (STATE_FILES, NATIONAL_FILES, ORIGIN_FILES)


def _value_by_layout(
    layouts: Sequence[Layout], get_value: Callable[[Layout], Column]
) -> Column:
    file_name = col("file_name")
    return coalesce(
        *(
            when(file_name.startswith(layout.prefix), get_value(layout))
            for layout in layouts
        )
    )


def open_files(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return file_name, source, header, missing_columns and text for files matching a layout."""
    matches_layout = reduce(
        or_, (col("file_name").startswith(layout.prefix) for layout in layouts)
    )
    required_headers = _value_by_layout(
        layouts, lambda layout: lit([layout.headings[name] for name in layout.needed])
    )
    return split_header(
        files.where(matches_layout).select("file_name", "file_bytes")
    ).withColumns(
        {
            "source": _value_by_layout(layouts, lambda layout: lit(layout.source)),
            "missing_columns": array_join(
                array_except(required_headers, "header"), ","
            ),
        }
    )


def parse_files(
    files: DataFrame, layouts: Sequence[Layout], reject_reason: Column | None = None
) -> DataFrame:
    """Parse files of several layouts in one pass, resolving columns by header name.

    Each record produces a row with file_name, source and the layouts' typed columns. Rejected rows
    also have the raw `record` and a `problem`: 'broken_quoting', 'field_count', 'not_an_integer',
    or any non-null value of `reject_reason`, an expression over the typed columns.
    A file that lacks required columns produces a single row with the problem 'missing_columns'.

    There is no shuffle, so chunk large files first: see `split_into_chunks` and `read_csv`.
    """
    dtypes = {
        column: dtype
        for layout in layouts
        for column, dtype in layout.staging.columns.items()
        if column in layout.headings
    }
    int_columns = [column for column, dtype in dtypes.items() if dtype == "bigint"]
    has_required_columns = col("missing_columns") == ""

    def header_index(column: str) -> Column:
        header_by_source = literal(
            {layout.source: layout.headings.get(column) for layout in layouts},
            _BY_SOURCE,
        )
        return array_position("header", header_by_source[col("source")]).cast("int") - 1

    file_bodies = open_files(files, layouts).select(
        "file_name",
        "source",
        "missing_columns",
        when(has_required_columns, col("text")).otherwise("").alias("text"),
        size("header").alias("width"),
        *(header_index(column).alias(f"{column}_at") for column in dtypes),
    )
    records = (
        split_records(file_bodies)
        .withColumns(
            {column: null_if_token(get("fields", f"{column}_at")) for column in dtypes}
        )
        .withColumns(
            {f"{column}_number": strict_integer(col(column)) for column in int_columns}
        )
    )

    parse_error = (
        when(~has_required_columns, MISSING_COLUMNS)
        .when(has_broken_quoting(col("record")), "broken_quoting")
        .when(size("fields") != col("width"), "field_count")
    )
    for column in int_columns:
        is_required = col("source").isin(
            [layout.source for layout in layouts if column in layout.needed]
        )
        is_malformed = col(column).isNotNull() & col(f"{column}_number").isNull()
        parse_error = parse_error.when(is_required & is_malformed, "not_an_integer")

    typed_df = records.where(col("record").isNotNull() | ~has_required_columns).select(
        "file_name",
        "source",
        *(
            col(f"{name}_number" if name in int_columns else name).alias(name)
            for name in dtypes
        ),
        parse_error.alias("problem"),
        "record",
        "missing_columns",
    )
    if reject_reason is not None:
        typed_df = typed_df.withColumn("problem", coalesce("problem", reject_reason))
    return typed_df.withColumn(
        "record", when(col("problem").isNotNull(), col("record"))
    )
