"""Geographic distribution of names, based on the state source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    min_by,
    struct,
)

from starmart.analysis.cells import sum_births_by, filter_known_states
from starmart.functions.measures import grand_total
from starmart.functions.rules import is_countable, decade_start
from starmart.operators.grouping import aggregate_by_key
from starmart.operators.ranking import top_n_per_group
from starmart.schemas import STATE_NAMES, STATES
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_tables


def find_overrepresented_names(
    state: DataFrame, states: DataFrame, top_n: int = 10
) -> DataFrame:
    """Find each state's top names by births in excess of the count expected for its size."""
    name_state_totals = sum_births_by(
        filter_known_states(state, states).where(is_countable()),
        "first_name",
        "state_code",
    )
    state_totals = name_state_totals.groupBy("state_code").agg(
        F.sum("births").alias("state_total")
    )
    state_totals = state_totals.withColumn(
        "all_births", grand_total(state_totals, "state_total")
    )

    def to_decimal(column: str) -> Column:
        return col(column).cast("decimal(19, 0)")

    # Scale the excess by total births to keep it an integer, so rounding can't affect ranks or ties.
    excess = to_decimal("births") * to_decimal("all_births") - to_decimal(
        "name_total"
    ) * to_decimal("state_total")
    expected = col("name_total").cast("double") * col("state_total") / col("all_births")
    # Each window partition and the broadcast table hold at most one row per state.
    name_total = F.sum("births").over(Window.partitionBy("first_name"))
    joined_df = name_state_totals.withColumn("name_total", name_total).join(
        broadcast(state_totals), "state_code"
    )
    return top_n_per_group(
        joined_df, ["state_code"], [excess.desc(), "first_name"], top_n
    ).select(
        "state_code",
        "place",
        "first_name",
        "births",
        expected.alias("expected_births"),
        (col("births") / expected).alias("lift"),
    )


def compute_geographic_spread(state: DataFrame, states: DataFrame) -> DataFrame:
    """Compute where and when each name was first reported, and how many states it reached.

    All steps reuse a single shuffle by name. After the first aggregation, a name has at most one
    row per year and state, which bounds the size of its window partitions.
    """
    return aggregate_by_key(
        filter_known_states(state, states).where(is_countable()),
        ["first_name"],
        _aggregate_spread,
    )


def _aggregate_spread(rows: DataFrame) -> DataFrame:
    year = col("birth_year")
    states_in_year = col("states_in_year")
    state_window = Window.partitionBy("first_name", "state_code")
    first_state_order = struct(year, -col("births"), "state_code")
    return (
        sum_births_by(rows, "first_name", "birth_year", "state_code")
        .withColumns(
            {
                "states_in_year": count("*").over(
                    Window.partitionBy("first_name", "birth_year")
                ),
                "state_births": F.sum("births").over(state_window),
                "enters_state": year == F.min(year).over(state_window),
            }
        )
        .groupBy("first_name")
        .agg(
            F.min(year).alias("first_year"),
            min_by("state_code", first_state_order).alias("first_state"),
            count_if("enters_state").alias("states_reached"),
            F.max(states_in_year).alias("widest_states"),
            min_by(year, struct(-states_in_year, year)).alias("widest_year"),
            (F.max("state_births") / F.sum("births")).alias("top_state_share"),
        )
    )


def _multiply_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's partial dot products and shared-name counts per decade and state pair."""
    for batch in batches:
        for decade in pc.unique(batch["decade_start"]):
            profiles = batch["profile"].filter(pc.equal(batch["decade_start"], decade))
            codes, counts = profiles.flatten().flatten()
            codes = codes.dictionary_encode()
            births = np.zeros((len(profiles), len(codes.dictionary)))
            births[
                profiles.value_parent_indices().to_numpy(), codes.indices.to_numpy()
            ] = counts
            dot_products = births.T @ births
            shared_counts = np.sign(births.T) @ np.sign(births)
            idx_a, idx_b = np.nonzero(shared_counts)
            pairs = {
                "decade_start": pa.repeat(decade, len(idx_a)),
                "state_a": codes.dictionary.take(idx_a),
                "state_b": codes.dictionary.take(idx_b),
                "shared": shared_counts[idx_a, idx_b].astype("int64"),
                "product": dot_products[idx_a, idx_b],
            }
            yield pa.record_batch(pairs)


def compute_state_similarity(state: DataFrame, states: DataFrame) -> DataFrame:
    """Compute shared-name counts and cosine similarity for state pairs with data in each decade.

    Births by state are collected into one row per name and decade. Tasks multiply those rows as a
    matrix and emit only partial sums, which avoids producing a row per name and state pair.
    """
    valid_df = filter_known_states(state.where(is_countable()), states)
    decade_col = "decade_start"
    pair_keys = [decade_col, "state_a", "state_b"]
    pair_totals = materialize(
        sum_births_by(
            valid_df, decade_start().alias(decade_col), "first_name", "state_code"
        )
        .groupBy(decade_col, "first_name")
        .agg(collect_list(struct("state_code", "births")).alias("profile"))
        .drop("first_name")
        .mapInArrow(
            _multiply_profiles,
            "decade_start bigint, state_a string, state_b string, shared bigint, product double",
        )
        .where("state_a <= state_b")
        .groupBy(pair_keys)
        .agg(F.sum("shared").alias("shared"), F.sum("product").alias("product"))
    )
    squared_norms = pair_totals.where("state_a = state_b").select(
        decade_col, "state_a", "product"
    )
    return (
        squared_norms.toDF(decade_col, "state_a", "aa")
        .join(squared_norms.toDF(decade_col, "state_b", "bb"), decade_col)
        .where("state_a < state_b")
        .join(pair_totals, pair_keys, "left")
        .fillna(0)
        .selectExpr(
            *pair_keys,
            "shared AS shared_names",
            "product / sqrt(aa * bb) AS similarity",
        )
    )


def state_signature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most overrepresented names in each state."""
    return find_overrepresented_names(
        *read_tables(spark, data_dir, STATE_NAMES, STATES)
    )


def name_geographic_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name's first reporting state and geographic spread."""
    return compute_geographic_spread(*read_tables(spark, data_dir, STATE_NAMES, STATES))


def state_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise similarity of the states' name distributions, per decade."""
    return compute_state_similarity(*read_tables(spark, data_dir, STATE_NAMES, STATES))
