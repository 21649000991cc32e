"""Compare queries that have exact results with a SQL or plain Python reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart.catalog import discover_queries
from starmart.expected_sql import read_expected_sql
from tests import by_hand
from tests.helpers import assert_same_rows, run_duckdb_query

QUERIES = discover_queries()
NON_EXACT_QUERIES = {
    "approx_coverage_quantiles",
    "approx_distinct_names",
    "approx_heavy_names",
    "chart_point_sample",
    "count_anomaly_model",
    "name_births_forecast",
    "name_gender_model",
    "name_origin_model",
    "name_trend_clusters",
    "similar_trend_names",
    "unknown_gender_resolution",
}
SURROGATE_KEYS = {"fact_id", "name_id"}


def assert_matches_reference(query, actual, data_dir):
    """Compare a result with its SQL or Python reference. New surrogate keys need only be unique."""
    if sql := read_expected_sql(query):
        expected = run_duckdb_query(data_dir, sql)
        assert actual.column_names == expected.column_names
    elif sql := read_expected_sql(query, "_without_ids"):
        expected = run_duckdb_query(data_dir, sql)
        (key,) = set(actual.column_names) - set(expected.column_names)
        assert key in SURROGATE_KEYS and actual[key].null_count == 0
        is_foreign_key = key == "name_id" and "year_date" in actual.column_names
        expected_key_count = (
            len(actual["first_name"].unique()) if is_foreign_key else len(actual)
        )
        assert len(actual[key].unique()) == expected_key_count
        actual = actual.drop_columns(key)
    else:
        expected = getattr(by_hand, query.__name__)(data_dir)
    assert len(expected) > 0
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def results(request, datasets):
    """Yield a future per selected case. Planning dominates small queries, so run four at once."""

    def run_query(name, data):
        return QUERIES[name](*datasets[data]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_handles_empty_tables(results, datasets, name, data):
    sql = read_expected_sql(QUERIES[name])
    assert_same_rows(
        results[name, data].result(),
        run_duckdb_query(datasets[data][1], sql) if sql else [],
    )
