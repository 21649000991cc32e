"""Test helpers for reading tables without Spark, comparing rows and injecting failures."""

import math
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

from starmart.sources.store import Store

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "double": pa.float64(),
}


def create_arrow_table(columns, rows):
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def create_dataframe(spark, columns, rows):
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    return spark.createDataFrame(create_arrow_table(columns, rows))


def read_table_rows(data_dir, table_name):
    return collect_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def collect_tuples(data):
    """Return the rows of a DataFrame or an Arrow table as plain tuples."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.register(path.stem, pq.read_table(path))
        return connection.sql(sql).to_arrow_table()


def _row_sort_key(row):
    """Sort by non-float values first so that floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return type(one) is type(other) and one == other


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(
            rows if isinstance(rows, list) else collect_tuples(rows), key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def fail_first_task_attempts(df):
    """Return the same rows, forcing a retry by failing each task's first attempt after its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


class Stopped(Exception):
    """Raised to simulate an interrupted job."""


@contextmanager
def stopping_at(table, occurrence=1):
    """Fail the given write to a table after its files are written, but before it is published."""
    original_publish = Store._publish
    write_counter = count(1)

    def publish_or_fail(store, target, version):
        if (
            target.name == table.name
            and version.parts
            and next(write_counter) == occurrence
        ):
            raise Stopped
        original_publish(store, target, version)

    with mock.patch.object(Store, "_publish", publish_or_fail):
        yield
