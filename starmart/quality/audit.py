"""Audit the star schema for constraints that a database would enforce but Parquet does not."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    countDistinct,
    explode,
    isnotnull,
    lit,
    split,
    when,
)

from starmart.functions.measures import zero_if_null, total
from starmart.functions.rules import MAX_NAME_LENGTH
from starmart.operators.constraints import (
    find_invalid_primary_keys,
    is_outside_domain,
    find_duplicate_keys,
    exceeds_max_length,
    find_unresolved_foreign_keys,
    with_has_member,
)
from starmart.operators.joins import lookup_join
from starmart.schemas import FACTS, GENDERS, NAMES, ORIGIN_NAMES, STAR_TABLES, STATES
from starmart.seeds import GENDER_DOMAIN, LISTED_ORIGIN
from starmart.sources.tables import read_table, read_tables
from starmart.star import Star

# Maximum length of each string column, in characters.
MAX_LENGTHS = {
    STATES.name: {"state_code": 15, "state_long": 31},
    NAMES.name: {"first_name": MAX_NAME_LENGTH, "origin": 255},
}
GRAIN = ["name_id", "year_date", "gender_id", "state_id"]


class IntegrityError(RuntimeError):
    """Raised when facts have null or unresolved foreign keys."""


def _foreign_keys(star: Star) -> dict[str, DataFrame]:
    return {"name_id": star.names, "gender_id": star.genders, "state_id": star.states}


def _find_violations(
    star: Star, table_name: str, rows: DataFrame
) -> dict[tuple[str, str], DataFrame]:
    """Map each (column, rule) to a DataFrame whose `row_count` sums to the number of violations."""
    rows_with_count = rows.withColumn("row_count", lit(1))
    primary_key = rows.columns[0]
    violations = {
        (primary_key, "primary_key"): find_invalid_primary_keys(rows, primary_key)
    }
    for column, limit in MAX_LENGTHS.get(table_name, {}).items():
        violations[column, "max_length"] = rows_with_count.where(
            exceeds_max_length(column, limit)
        )
    if table_name == GENDERS.name:
        violations["gender", "domain"] = rows_with_count.where(
            is_outside_domain("gender", GENDER_DOMAIN)
        )
    if table_name == FACTS.name:
        for column, dimension in _foreign_keys(star).items():
            violations[column, "foreign_key"] = find_unresolved_foreign_keys(
                rows, dimension, column
            ).dropna()
    return violations


def audit_constraints(star: Star) -> DataFrame:
    """Return rows_checked and the number of violations for each table, column and rule."""
    reports = []
    for table, rows in zip(STAR_TABLES, star):
        rows_checked = rows.agg(count("*")).scalar()
        for (column, rule), violations in _find_violations(
            star, table.name, rows
        ).items():
            reports.append(
                violations.agg(total("row_count").alias("violations")).select(
                    lit(table.name).alias("table_name"),
                    lit(column).alias("column_name"),
                    lit(rule).alias("rule_name"),
                    rows_checked.alias("rows_checked"),
                    "violations",
                )
            )
    return reduce(DataFrame.union, reports)


def with_broken_references(star: Star) -> DataFrame:
    """Return the facts with `broken`, a comma-separated list of unresolved foreign key columns.

    Null foreign keys are not reported.
    """
    facts = star.facts
    for column, dimension in _foreign_keys(star).items():
        flagged = with_has_member(facts, dimension, column)
        facts = flagged.withColumnRenamed("has_member", f"has_{column}")
    broken_keys = (
        when(isnotnull(key) & ~col(f"has_{key}"), key) for key in _foreign_keys(star)
    )
    return facts.select(
        *star.facts.columns, concat_ws(",", *broken_keys).alias("broken")
    )


def find_orphans(star: Star) -> DataFrame:
    """Return one row per fact and unresolved foreign key."""
    missing_ids = (
        when(col("column_name") == key, col(key)) for key in _foreign_keys(star)
    )
    return (
        with_broken_references(star)
        .where("broken != ''")
        .withColumn("column_name", explode(split("broken", ",")))
        .select(
            "fact_id",
            "column_name",
            coalesce(*missing_ids).alias("missing_id"),
            "births",
        )
    )


def require_resolved_ids(star: Star) -> None:
    """Raise `IntegrityError` if any fact's foreign key is null or missing from its dimension."""
    unresolved_keys = [
        find_unresolved_foreign_keys(star.facts, dimension, column)
        for column, dimension in _foreign_keys(star).items()
    ]
    if (
        unresolved_count := reduce(DataFrame.union, unresolved_keys)
        .agg(total("row_count"))
        .first()[0]
    ):
        raise IntegrityError(
            f"{unresolved_count} ids of facts are null or in no dimension"
        )


def find_duplicate_cells(facts: DataFrame) -> DataFrame:
    """Find duplicates at the fact grain. Equal births suggest a double load, unequal a conflict."""
    return find_duplicate_keys(
        facts,
        GRAIN,
        F.min("fact_id").alias("first_fact_id"),
        countDistinct("births").alias("distinct_counts"),
        F.sum("births").alias("births"),
    ).withColumnRenamed("row_count", "facts")


def find_stale_labels(
    star: Star, origin_names: DataFrame, label: str = LISTED_ORIGIN
) -> DataFrame:
    """Return names whose origin disagrees with the origin list, with their total births.

    `finding` is 'not_marked' for a listed name without the label, which the next enrichment fixes,
    or 'not_listed' for a labeled name that is no longer listed. Loads never remove such labels.
    """
    listed_names = (
        origin_names.select("first_name").distinct().withColumn("listed", lit(True))
    )
    is_listed = isnotnull("listed")
    finding = when(is_listed, "not_marked").otherwise("not_listed")
    births_by_name = star.facts.groupBy("name_id").agg(F.sum("births").alias("births"))
    return (
        lookup_join(star.names, listed_names, "first_name", "left")
        .where(is_listed != col("origin").eqNullSafe(label))
        .join(births_by_name, "name_id", "left")
        .select(
            *NAMES.columns,
            finding.alias("finding"),
            zero_if_null("births").alias("births"),
        )
    )


def warehouse_constraint_audit(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count primary key, foreign key, string length and gender domain violations."""
    return audit_constraints(Star.read(spark, data_dir, root))


def fact_orphans(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the facts that reference a missing dimension row."""
    return find_orphans(Star.read(spark, data_dir, root))


def duplicate_fact_cells(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the grain keys that occur more than once in the fact table."""
    return find_duplicate_cells(*read_tables(spark, data_dir, FACTS, root=root))


def origin_label_audit(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the names whose origin disagrees with the current origin list."""
    star = Star.read(spark, data_dir, root)
    return find_stale_labels(star, read_table(spark, data_dir, ORIGIN_NAMES))
