"""String expressions for names and CSV values."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    left,
    length,
    lit,
    lower,
    nullif,
    pandas_udf,
    sequence,
    shiftright,
    substr,
    when,
)

# Tokens that mark a missing value in source files. "Nan" is excluded because it is a real name.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")
PADDING = " \N{NO-BREAK SPACE}"


def null_if_token(text: Column) -> Column:
    return when(~text.isin(*NULL_TOKENS), text)


def strict_integer(text: Column) -> Column:
    """Parse digits with an optional minus as a bigint. Return null on other input or overflow."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def lower_and_trim(text: Column | str) -> Column:
    """Lowercase text and trim leading and trailing spaces and no-break spaces."""
    return lower(btrim(text, lit(PADDING)))


def _normalize_nfc(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFC")


def normalize_name(column: str) -> Column:
    """Normalize a name to Unicode NFC, lowercase it, and trim spaces and no-break spaces.

    Accents are preserved. An empty result becomes null.
    """
    nfc_name = pandas_udf(_normalize_nfc, "string")(column)
    return nullif(lower_and_trim(nfc_name), lit(""))


def edit_pattern_indices(text: Column) -> Column:
    """Return a string's edit pattern indices: odd for code points, even for insertion points."""
    return sequence(lit(0), 2 * length(text))


def edit_pattern(text: Column, index: Column) -> Column:
    """Build a blocking key from an edit position and the text around it.

    An odd `index` removes the code point at that position; an even one marks an insertion point.
    Two different strings share a pattern if and only if they differ by one insertion, deletion or
    substitution, so grouping by pattern finds all such neighbours without pairwise comparison.
    """
    position = shiftright(index, 1)
    suffix = substr(text, position + 1 + index % 2)
    return concat(position.cast("string"), lit(":"), left(text, position), suffix)
