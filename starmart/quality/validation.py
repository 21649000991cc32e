"""Validate the raw sources against the warehouse's data quality rules before staging."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, when

from starmart.concurrency import run_concurrently
from starmart.functions.rules import (
    MIN_PUBLISHED_BIRTHS,
    fails,
    is_valid_name,
    is_valid_year,
)
from starmart.operators.keys import with_static_id
from starmart.schemas import NATIONAL_NAMES, STATE_NAMES, STATES, Table
from starmart.seeds import GENDER_DOMAIN
from starmart.sources.scratch import materialize
from starmart.sources.store import Store
from starmart.sources.tables import (
    union_sources,
    read_as_stored,
    read_sources,
    read_table,
)

ACCEPTED_STATE = STATE_NAMES.derive("accepted_state_names")
ACCEPTED_NATIONAL = NATIONAL_NAMES.derive("accepted_national_names")
INPUT_QUARANTINE = Table(
    "quarantine_input", {"source": "string", **STATE_NAMES.columns, "reasons": "string"}
)


class ValidationResult(NamedTuple):
    """Overall pass/fail status, and one row of findings per source and rule."""

    passed: bool
    findings: DataFrame


def _with_violation_flags(
    rows: DataFrame, states: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the rows with a `breaks_<rule>` flag per applicable rule, and the rule names."""
    rules = {
        "row_id": col("row_id").isNotNull(),
        "name": is_valid_name(),
        "year": is_valid_year(),
        "gender": col("gender").isin(*GENDER_DOMAIN),
        "state": col("state_id").isNotNull(),
        "births": col("births") >= MIN_PUBLISHED_BIRTHS,
    }
    if "state_code" in rows.columns:
        rows = with_static_id(rows, states, "state_code", "state_id")
    else:
        del rules["state"]
    flags = {f"breaks_{name}": fails(rule) for name, rule in rules.items()}
    return rows.withColumns(flags), list(rules)


def count_violations(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Compute rows_checked, violations and pass/fail status for each rule in a single pass."""
    flagged, rules = _with_violation_flags(rows, states)
    return (
        flagged.agg(
            count("*").alias("rows_checked"),
            *(count_if(f"breaks_{rule}").alias(rule) for rule in rules),
        )
        .unpivot("rows_checked", rules, "rule_name", "violations")
        .selectExpr(
            "rule_name", "rows_checked", "violations", "violations = 0 AS passed"
        )
    )


def with_rejection_reasons(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of violated rules that is empty for valid rows."""
    flagged, rules = _with_violation_flags(rows, states)
    reasons = concat_ws(",", *(when(col(f"breaks_{rule}"), rule) for rule in rules))
    return flagged.select(*rows.columns, reasons.alias("reasons"))


def validate_sources(
    state: DataFrame, national: DataFrame, states: DataFrame
) -> ValidationResult:
    """Check both source schemas, raising `SchemaError` on a mismatch, then validate every row."""
    STATE_NAMES.check(state)
    NATIONAL_NAMES.check(national)
    findings = materialize(
        union_sources(
            count_violations(STATE_NAMES.conform(state), states),
            count_violations(NATIONAL_NAMES.conform(national), states),
        )
    )
    return ValidationResult(findings.where("NOT passed").isEmpty(), findings)


def split_sources(
    store: Store, state: DataFrame, national: DataFrame, states: DataFrame
) -> DataFrame:
    """Write each source's valid rows, quarantine the rest, and return the quarantined rows."""
    state, national = with_rejection_reasons(state, states), with_rejection_reasons(
        national, states
    )
    is_valid = col("reasons") == ""
    run_concurrently(
        store.spark,
        lambda: store.replace(ACCEPTED_STATE, state.where(is_valid)),
        lambda: store.replace(ACCEPTED_NATIONAL, national.where(is_valid)),
        lambda: store.replace(
            INPUT_QUARANTINE, union_sources(state, national).where(~is_valid)
        ),
    )
    return store.read(INPUT_QUARANTINE)


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each source and rule."""
    return validate_sources(
        read_as_stored(spark, data_dir, STATE_NAMES),
        read_as_stored(spark, data_dir, NATIONAL_NAMES),
        read_table(spark, data_dir, STATES),
    ).findings


def input_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Split the sources into accepted and rejected rows, and return the latter with reasons."""
    states = read_table(spark, data_dir, STATES)
    return split_sources(Store(spark, root), *read_sources(spark, data_dir), states)
