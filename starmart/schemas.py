"""Schema definitions for the source, staging and star schema tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starmart.seeds import UNKNOWN_ORIGIN


class SchemaError(ValueError):
    """Raised when a DataFrame's columns or types do not match the table schema."""


@dataclass(frozen=True)
class Table:
    """A table definition: its name, columns and their SQL types.

    `identity` is the surrogate key column, `partition_by` is the storage partition column, and
    `defaults` holds the default values for columns that a write may omit.
    """

    name: str
    columns: Mapping[str, str]
    identity: str | None = None
    partition_by: str | None = None
    defaults: Mapping[str, str | None] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def derive(self, name: str, **extra_columns: str) -> Table:
        """Define a new table with these columns plus `extra_columns`, which default to null."""
        defaults = {**self.defaults, **dict.fromkeys(extra_columns)}
        return Table(name, {**self.columns, **extra_columns}, defaults=defaults)

    def check(self, df: DataFrame) -> None:
        """Raise `SchemaError` unless `df` has every declared column with its declared type."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
            for column, dtype in self.columns.items()
            if actual_types.get(column) != dtype
        ]
        if mismatches:
            raise SchemaError(f"{self.name}: {'; '.join(mismatches)}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns by name, cast them and fill in defaults."""
        missing = [column for column in self.columns if column not in df.columns]
        missing_required = [column for column in missing if column not in self.defaults]
        if missing_required:
            raise SchemaError(
                f"{self.name}: missing column {', '.join(missing_required)}"
            )
        if missing:
            df = df.withColumns(
                {column: lit(self.defaults[column]) for column in missing}
            )
        return df.selectExpr(
            *(
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in self.columns.items()
            )
        )


STATE_NAMES = Table(
    "state_names",
    {
        "row_id": "bigint",
        "first_name": "string",
        "birth_year": "bigint",
        "gender": "string",
        "state_code": "string",
        "births": "bigint",
    },
)
NATIONAL_NAMES = Table(
    "national_names",
    {
        column: dtype
        for column, dtype in STATE_NAMES.columns.items()
        if column != "state_code"
    },
)
ORIGIN_NAMES = Table(
    "origin_names",
    {"first_name": "string", "meaning": "string"},
    defaults={"meaning": None},
)
ORIGIN_UPDATES = Table(
    "origin_updates",
    {
        "update_id": "bigint",
        "first_name": "string",
        "origin": "string",
        "valid_from": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
)

SOURCE_FILES = Table(
    "source_files",
    {"file_name": "string", "file_bytes": "binary", "published_at": "timestamp_ntz"},
)
LANDED_FILES = Table(
    "landed_files",
    {"file_name": "string", "file_bytes": "binary", "landed_at": "timestamp_ntz"},
)
MANIFEST_LINES = Table("manifest_lines", {"line_text": "string"})

# `file_name` is null for rows that were staged from a table.
RAW_STATE = STATE_NAMES.derive("raw_statenames", file_name="string")
RAW_NATIONAL = NATIONAL_NAMES.derive("raw_nationalnames", file_name="string")
RAW_ORIGINS = ORIGIN_NAMES.derive("raw_data", file_name="string")
STAGING_TABLES = (RAW_STATE, RAW_NATIONAL, RAW_ORIGINS)

GENDERS = Table("d_genders", {"gender_id": "bigint", "gender": "string"})
STATES = Table(
    "d_states", {"state_id": "bigint", "state_code": "string", "state_long": "string"}
)
STATE_LIST = STATES.derive("state_list")
NAMES = Table(
    "d_names",
    {"name_id": "bigint", "first_name": "string", "origin": "string"},
    identity="name_id",
    defaults={"origin": UNKNOWN_ORIGIN},
)
# `source` and `row_id` are lineage columns. They are null for facts loaded by other tools.
FACTS = Table(
    "f_name_counts",
    {
        "fact_id": "bigint",
        "name_id": "bigint",
        "year_date": "date",
        "gender_id": "bigint",
        "state_id": "bigint",
        "births": "bigint",
        "source": "string",
        "row_id": "bigint",
    },
    identity="fact_id",
    partition_by="year_date",
    defaults={"source": None, "row_id": None},
)
STAR_TABLES = (NAMES, STATES, GENDERS, FACTS)
