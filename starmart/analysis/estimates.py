"""Approximate queries using sketches and samples, trading a known error for a much smaller shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from starmart.analysis.cells import (
    CELL_KEYS,
    sum_births_by,
    filter_known_states,
    get_matched_cells,
    size_band,
)
from starmart.functions.rules import is_countable, decade_start, is_valid_year
from starmart.operators.ranking import top_n_per_group
from starmart.schemas import STATE_NAMES, STATES, Table
from starmart.sources.scratch import materialize
from starmart.sources.store import Store
from starmart.sources.tables import read_sources, read_table, read_tables

NAME_SKETCHES = Table(
    "name_sketches",
    {"state_code": "string", "decade_start": "bigint", "sketch": "binary"},
)
# 2**14 HyperLogLog registers have a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def sketch_names(state: DataFrame, states: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of names for each state and decade.

    Names are hashed first because the sketch would otherwise ignore empty strings.
    """
    return (
        filter_known_states(state, states)
        .where(col("first_name").isNotNull() & is_valid_year())
        .groupBy("state_code", decade_start().alias("decade_start"))
        .agg(hll_sketch_agg(xxhash64("first_name"), SKETCH_BITS).alias("sketch"))
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct names over a cube of state and decade. Null keys mark rolled-up totals."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube("state_code", "decade_start").agg(
        estimate.alias("names_estimate")
    )


def coverage_quantiles(
    state: DataFrame, national: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate per-decade quantiles of the state-to-national birth ratio for matched cells."""
    coverage = col("state_births") / col("national_births")
    quantiles = percentile_approx(
        coverage, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        get_matched_cells(state, national)
        .groupBy(decade_start().alias("decade_start"))
        .agg(count("*").alias("cells"), quantiles.alias("coverage"))
        .withColumn("pct", lit(list(percentiles)).cast("array<bigint>"))
        .select("decade_start", "cells", inline(arrays_zip("pct", "coverage")))
        .select("decade_start", "pct", "cells", "coverage")
    )


def find_heavy_hitters(state: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find names that account for at least `min_share` of a decade's births.

    Partial aggregation before the shuffle is cheaper than a sketch, so the estimate is exact.
    """
    decade = decade_start().alias("decade_start")
    name_totals = materialize(
        sum_births_by(state.where(is_countable()), decade, "first_name")
    )
    # Safe to broadcast: valid years span only 900 decades.
    decade_totals = name_totals.groupBy("decade_start").agg(
        F.sum("births").alias("decade_births")
    )
    return (
        name_totals.join(broadcast(decade_totals), "decade_start")
        .where(col("births") / col("decade_births") >= min_share)
        .withColumnRenamed("births", "births_estimate")
    )


def sample_cells(state: DataFrame, national: DataFrame, size: int = 500) -> DataFrame:
    """Sample up to `size` cells per size band, taking the lowest key hashes for determinism."""
    cells = get_matched_cells(state, national).withColumn("band", size_band())
    band_counts = cells.groupBy("band").agg(count("*").alias("band_cells"))
    return (
        top_n_per_group(cells, ["band"], [xxhash64(*CELL_KEYS), *CELL_KEYS], size)
        .join(broadcast(band_counts), "band")
        .select(*CELL_KEYS, "band", "state_births", "national_births", "band_cells")
    )


def approx_distinct_names(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store a sketch per state and decade, and estimate distinct names from the stored sketches."""
    store = Store(spark, root)
    store.replace(
        NAME_SKETCHES, sketch_names(*read_tables(spark, data_dir, STATE_NAMES, STATES))
    )
    return merge_sketches(store.read(NAME_SKETCHES))


def approx_coverage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the state source's cell coverage, per decade."""
    return coverage_quantiles(*read_sources(spark, data_dir))


def approx_heavy_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names that account for at least 0.1% of a decade's births."""
    return find_heavy_hitters(read_table(spark, data_dir, STATE_NAMES))


def chart_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 500 cells per size band for plotting."""
    return sample_cells(*read_sources(spark, data_dir))
