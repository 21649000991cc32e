"""Tests that jobs behave consistently regardless of state cardinality or training set size."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import log1p

from starmart.analysis.geography import state_similarity
from starmart.analysis.hidden_births import hidden_births_by_state
from starmart.marts.cube import dashboard_cube
from starmart.models.forecast import forecast_births
from starmart.schemas import FACTS, GENDERS, NAMES, NATIONAL_NAMES, STATE_NAMES, STATES
from tests.helpers import create_arrow_table, create_dataframe
from tests.test_queries import assert_matches_reference


@pytest.fixture(scope="module")
def many_states_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("many_states")
    rng = random.Random(0)
    birth_counts = [
        (rng.randrange(9), rng.randrange(1002), rng.randint(5, 50)) for _ in range(150)
    ]
    tables = [
        (STATES, [(state, f"S{state}", f"State {state}") for state in range(1002)]),
        (GENDERS, [(1, "F")]),
        (NAMES, [(name, f"N{name}", "unknown") for name in range(9)]),
        (
            FACTS,
            [
                (0, name, date(2000, 1, 1), 1, state, n)
                for name, state, n in birth_counts
            ],
        ),
        (
            STATE_NAMES,
            [
                (0, f"N{name}", 2000, "F", f"S{state}", n)
                for name, state, n in birth_counts
            ],
        ),
        (NATIONAL_NAMES, [(0, f"N{name}", 2000, "F", 2000) for name in range(9)]),
    ]
    for table, rows in tables:
        pq.write_table(
            create_arrow_table(table.columns, rows), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "query", [dashboard_cube, state_similarity, hidden_births_by_state]
)
def test_query_matches_reference_with_over_1000_states(spark, many_states_dir, query):
    assert_matches_reference(
        query, query(spark, many_states_dir).toArrow(), many_states_dir
    )


@pytest.mark.parametrize("training_rows", [1, 69])
def test_forecast_beats_naive_baseline_with_small_training_set(spark, training_rows):
    rows = [
        (0, f"N{name}", year, "F", (50 + name % 60) * 2 ** (year - 2017))
        for name in range(150)
        for year in range(2017 if name < training_rows else 2018, 2020)
    ]
    forecast_df = forecast_births(
        create_dataframe(spark, NATIONAL_NAMES.columns, rows), 2019
    )
    prediction_cols = ("predicted_births", "previous_births")
    errors = (
        F.sum(F.abs(log1p(col) - log1p("actual_births"))) for col in prediction_cols
    )
    model_error, baseline_error = forecast_df.agg(*errors).first()
    assert model_error <= 0.95 * baseline_error
