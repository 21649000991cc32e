"""Column expressions for validation rules and for mapping raw values to warehouse values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_date,
    pmod,
    when,
    year,
)

from starmart.seeds import GENDER_DOMAIN

MAX_NAME_LENGTH = 255
# Four-digit years. This also limits every per-year summary to 9,000 rows.
FIRST_YEAR = 1000
LAST_YEAR = 9999
# The publisher suppresses cells with fewer births.
MIN_PUBLISHED_BIRTHS = 5


def fails(rule: Column) -> Column:
    """Return true where `rule` is false or null."""
    return ~coalesce(rule, lit(False))


def is_valid_name() -> Column:
    return length("first_name") <= MAX_NAME_LENGTH


def is_valid_year() -> Column:
    return col("birth_year").between(FIRST_YEAR, LAST_YEAR)


def is_countable() -> Column:
    """Match the rows included in analyses: non-null name, valid year and positive births."""
    return col("first_name").isNotNull() & is_valid_year() & (col("births") > 0)


def year_date() -> Column:
    """Return 1 January of the birth year, or null if the year is invalid."""
    return when(is_valid_year(), make_date("birth_year", lit(1), lit(1)))


def year_of_date() -> Column:
    """Extract the birth year from a fact row's `year_date`."""
    return year("year_date").cast("bigint")


def decade_start() -> Column:
    return col("birth_year") - pmod("birth_year", lit(10))


def national_gender_id() -> Column:
    """Return a national row's gender_id. Any code but M or F, including null, maps to "other"."""
    gender = col("gender")
    return (
        when(gender == "M", GENDER_DOMAIN.index("M"))
        .when(gender == "F", GENDER_DOMAIN.index("F"))
        .otherwise(GENDER_DOMAIN.index("other"))
        .cast("bigint")
    )
