"""Reconcile the state and national sources by comparing each cell's share of total births.

Shares are compared instead of counts because the totals differ: the national source starts earlier
and the state source suppresses small cells.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from starmart.analysis.cells import (
    CELL_KEYS,
    POPULAR_BIRTHS_THRESHOLD,
    RARE_BIRTHS_THRESHOLD,
    drop_null_cell_keys,
)
from starmart.functions.measures import grand_total, total
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_n_rows
from starmart.quality.profile import summarize
from starmart.schemas import NATIONAL_NAMES, STATE_NAMES
from starmart.sources.delivery import read_csv_chunks
from starmart.sources.layouts import NATIONAL_FILES, STATE_FILES, parse_files
from starmart.sources.scratch import materialize
from starmart.sources.tables import union_sources, has_table, read_sources


class ConsistencyAnalysis:
    """Builds the source profile, report, chart points, largest deviations and their source rows.

    State rows are summed per cell. National rows are not aggregated, so duplicates remain visible.
    """

    def __init__(self, state: DataFrame, national: DataFrame):
        self.state = state
        self.national = national

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> ConsistencyAnalysis:
        """Create an analysis from the source tables in `data_dir`, falling back to CSV files."""
        if has_table(spark, data_dir, STATE_NAMES):
            return cls(*read_sources(spark, data_dir))
        return cls.of_files(read_csv_chunks(spark, data_dir))

    @classmethod
    def of_files(cls, chunks: DataFrame) -> ConsistencyAnalysis:
        """Create an analysis from state and national CSV chunks, skipping malformed records."""
        layouts = (STATE_FILES, NATIONAL_FILES)
        parsed_df = parse_files(chunks, layouts).drop("file_name", "record")
        # Materialize before filtering so Spark doesn't re-parse each record for the filter.
        valid_df = materialize(parsed_df).where("problem IS NULL")
        state, national = (
            valid_df.where(col("source") == layout.source) for layout in layouts
        )
        return cls(STATE_NAMES.conform(state), NATIONAL_NAMES.conform(national))

    def outputs(self) -> dict[str, DataFrame]:
        """Return all output DataFrames, keyed by name."""
        return {
            "profile": self.profile(),
            "report": self.report(),
            "chart_points": self.chart_points(),
            "worst": self.worst(),
            "worst_popular": self.worst(national_above=POPULAR_BIRTHS_THRESHOLD),
            "rows_behind_worst": self.rows_behind_worst(),
        }

    def profile(self) -> DataFrame:
        """Return each source's size, year range, number of gender codes and total births."""
        return union_sources(summarize(self.state), summarize(self.national))

    def report(self) -> DataFrame:
        """Compare national rows with per-cell state totals using a full outer join."""
        return self._compare("full").drop("state_total", "national_total")

    def chart_points(
        self,
        popular_above: int = POPULAR_BIRTHS_THRESHOLD,
        rare_below: int = RARE_BIRTHS_THRESHOLD,
    ) -> DataFrame:
        """Return the data points for three scatter plots.

        'all' and 'rare' plot state share against national share; 'popular' plots the national
        count against the percentage deviation.
        """
        national_count = col("count_national")

        def build_point(
            chart: str, condition: Column, x_col: str, y_col: str
        ) -> Column:
            return struct(
                lit(chart).alias("chart"),
                when(condition, col(x_col)).alias("x"),
                col(y_col).cast("double").alias("y"),
            )

        points = array(
            build_point("all", lit(True), "share_national", "share_state"),
            build_point(
                "popular",
                national_count > popular_above,
                "rel_diff_pct",
                "count_national",
            ),
            build_point(
                "rare", national_count < rare_below, "share_national", "share_state"
            ),
        )
        points_df = self._pairs.select(*CELL_KEYS, inline(points)).dropna(
            subset=["x", "y"]
        )
        return points_df.select("chart", *CELL_KEYS, "x", "y")

    def worst(self, top_n: int = 10, national_above: int | None = None) -> DataFrame:
        """Return the top matched rows by share deviation, optionally above a national count."""
        matched_df = self._pairs.where("rel_diff_abs IS NOT NULL")
        if national_above is not None:
            matched_df = matched_df.where(col("count_national") > national_above)
        # Equivalent to rel_diff_abs, but equal count ratios tie exactly in floating point.
        deviation = F.abs(
            try_divide("count_national", "count_state")
            / try_divide("national_total", "state_total")
            - 1
        )
        return top_n_rows(
            matched_df, [deviation.desc(), *CELL_KEYS, "count_national"], top_n
        ).select("place", *CELL_KEYS, "count_state", "count_national", "rel_diff_abs")

    def rows_behind_worst(self, top_n: int = 10) -> DataFrame:
        """Return all rows from both sources for the cells with the largest deviations."""
        cells = broadcast(self.worst(top_n).select(*CELL_KEYS))
        source_rows = union_sources(self.state, self.national).join(
            cells, CELL_KEYS, "left_semi"
        )
        return source_rows.select(
            "source", "row_id", *CELL_KEYS, "state_code", "births"
        )

    @cached_property
    def _pairs(self) -> DataFrame:
        return self._compare("inner")

    def _compare(self, how: str) -> DataFrame:
        state_sums = (
            drop_null_cell_keys(self.state)
            .groupBy(*CELL_KEYS)
            .agg(total("births").alias("count_state"))
        )
        national = self.national.select(
            *CELL_KEYS, col("births").alias("count_national")
        )
        return (
            lookup_join(national, state_sums, CELL_KEYS, how)
            .select(
                *CELL_KEYS,
                "count_state",
                "count_national",
                grand_total(state_sums, "count_state").alias("state_total"),
                grand_total(self.national, "births").alias("national_total"),
            )
            .selectExpr(
                "*",
                "try_divide(count_state, state_total) AS share_state",
                "try_divide(count_national, national_total) AS share_national",
            )
            .selectExpr(
                "*", "try_divide(share_national - share_state, share_state) AS rel_diff"
            )
            .selectExpr(
                "*", "abs(rel_diff) AS rel_diff_abs", "100 * rel_diff AS rel_diff_pct"
            )
        )


def consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's counts and shares in both sources, and the relative share difference."""
    return ConsistencyAnalysis.read(spark, data_dir).report()


def landed_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the consistency report from landed CSV files to validate a delivery before loading."""
    return ConsistencyAnalysis.of_files(read_csv_chunks(spark, data_dir)).report()


def consistency_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scatter plot points for all, popular and rare cells."""
    return ConsistencyAnalysis.read(spark, data_dir).chart_points()


def worst_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cells with the largest deviation between the sources."""
    return ConsistencyAnalysis.read(spark, data_dir).worst()


def worst_deviations_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest deviations among names too popular for suppression to be the cause."""
    return ConsistencyAnalysis.read(spark, data_dir).worst(
        national_above=POPULAR_BIRTHS_THRESHOLD
    )


def deviation_drill_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows for the ten largest deviations."""
    return ConsistencyAnalysis.read(spark, data_dir).rows_behind_worst()
