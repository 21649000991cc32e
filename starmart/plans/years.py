"""Partition pruning helpers, so that a load reads and rewrites only the affected years.

There are at most 9,000 valid years. Collecting them replaces a join with a pushed-down filter.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from starmart.functions.rules import is_valid_year, year_of_date


def get_source_years(rows: DataFrame) -> set[int]:
    """Return the distinct valid birth years in the source rows."""
    return {
        year
        for (year,) in rows.where(is_valid_year())
        .select("birth_year")
        .distinct()
        .collect()
    }


def get_loaded_years(facts: DataFrame) -> set[int]:
    """Return the valid years that have a fact dated 1 January."""
    year_start_facts = facts.where("dayofyear(year_date) = 1")
    return get_source_years(year_start_facts.select(year_of_date().alias("birth_year")))


def birth_year_predicate(years: Collection[int]) -> str:
    """Build a SQL predicate for source rows in the given years."""
    return _in_predicate("birth_year", [str(year) for year in sorted(years)])


def fact_year_predicate(years: Collection[int]) -> str:
    """Build a SQL predicate for facts dated on any day of the given years."""
    return _in_predicate("year(year_date)", [str(year) for year in sorted(years)])


def fact_year_start_predicate(years: Collection[int]) -> str:
    """Build a SQL predicate for facts dated 1 January of `years`, the date the loaders assign."""
    return _in_predicate(
        "year_date", [f"DATE '{year}-01-01'" for year in sorted(years)]
    )


def _in_predicate(expression: str, literals: list[str]) -> str:
    return f"{expression} IN ({', '.join(literals)})" if literals else "false"
