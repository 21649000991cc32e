"""Check that sketches and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from starmart.analysis import estimates
from starmart.sources.tables import read_sources
from tests.helpers import assert_same_rows, run_duckdb_query, collect_tuples

SHARED_CELLS_SQL = """
WITH cells AS (
    SELECT first_name, gender, birth_year,
           sum(births) FILTER (is_state)::BIGINT AS state_births,
           sum(births) FILTER (is_state IS NULL)::BIGINT AS national_births
    FROM (SELECT *, true AS is_state FROM state_names UNION ALL BY NAME FROM national_names)
    WHERE births > 0 AND birth_year BETWEEN 1000 AND 9999
    GROUP BY ALL
)
SELECT * FROM cells WHERE COLUMNS(*) IS NOT NULL
"""


def test_approx_distinct_names_are_within_five_percent(dataset):
    exact = run_duckdb_query(
        dataset[1],
        """
        SELECT state_code, birth_year // 10 * 10 AS decade, count(DISTINCT first_name)
        FROM state_names SEMI JOIN d_states USING (state_code)
        WHERE first_name IS NOT NULL AND birth_year BETWEEN 1000 AND 9999
        GROUP BY CUBE (state_code, decade)
        """,
    )
    estimated = {
        row[:2]: row[2]
        for row in collect_tuples(estimates.approx_distinct_names(*dataset))
    }
    assert len(estimated) == len(exact)
    for state_code, decade, name_count in collect_tuples(exact):
        assert abs(estimated[state_code, decade] - name_count) <= 0.05 * name_count


def test_quantile_rank_error_is_within_one_percent(dataset):
    cells = collect_tuples(run_duckdb_query(dataset[1], SHARED_CELLS_SQL))
    quantiles = collect_tuples(estimates.approx_coverage_quantiles(*dataset))
    assert len(quantiles) == len(estimates.PERCENTS) * len(
        {cell[2] // 10 for cell in cells}
    )
    for decade, pct, size, coverage in quantiles:
        values = sorted(
            cell[3] / cell[4] for cell in cells if 0 <= cell[2] - decade < 10
        )
        min_rank = bisect_left(values, coverage) + 1
        max_rank = bisect_right(values, coverage)
        assert size == len(values) and min_rank <= max_rank
        assert (
            min_rank - size / 100 - 1 <= size * pct / 100 <= max_rank + size / 100 + 1
        )


def test_heavy_hitters_are_complete_and_within_error_bound(dataset):
    exact = run_duckdb_query(
        dataset[1],
        """
        SELECT birth_year // 10 * 10 AS decade, first_name, sum(births)::BIGINT,
               (sum(sum(births)) OVER (PARTITION BY decade))::BIGINT
        FROM state_names
        WHERE first_name IS NOT NULL AND births > 0 AND birth_year BETWEEN 1000 AND 9999
        GROUP BY decade, first_name
        """,
    )
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_heavy_names(*dataset))
    }
    for decade, name, births, total_births in collect_tuples(exact):
        if (decade, name) in heavy_hitters:
            estimate, decade_births = heavy_hitters.pop((decade, name))
            assert decade_births == total_births and births >= 0.0009 * total_births
            assert 0 <= births - estimate <= 0.0001 * total_births
        else:
            assert births < 0.001 * total_births
    assert not heavy_hitters


def test_stratified_sample_is_representative_and_independent_of_row_order(dataset):
    def get_stratum(cell):
        return "rare" if cell[4] < 250 else "popular" if cell[4] > 255 else "between"

    cells = collect_tuples(run_duckdb_query(dataset[1], SHARED_CELLS_SQL))
    sample = collect_tuples(estimates.chart_point_sample(*dataset))
    for stratum in set(map(get_stratum, cells)):
        population = {cell for cell in cells if get_stratum(cell) == stratum}
        sampled = {row[:3] + row[4:6] for row in sample if row[3] == stratum}
        assert sampled <= population and len(sampled) == min(500, len(population))
        assert {row[6] for row in sample if row[3] == stratum} == {len(population)}
        for column in (0, 2, 4):
            sample_values, population_values = (
                sorted(cell[column] for cell in group)
                for group in (sampled, population)
            )
            for threshold in set(population_values):
                cdfs = [
                    bisect_left(values, threshold) / len(values)
                    for values in (sample_values, population_values)
                ]
                assert abs(cdfs[0] - cdfs[1]) <= 0.1

    repartitioned_dfs = (df.repartition(5, "births") for df in read_sources(*dataset))
    assert_same_rows(estimates.sample_cells(*repartitioned_dfs), sample)
