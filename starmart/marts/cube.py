"""Precompute dashboard aggregates for every combination of filter dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    getbit,
    grouping_id,
    lit,
    posexplode,
    when,
)

from starmart.functions.measures import total
from starmart.operators.cubes import cube_per_item
from starmart.operators.keys import with_dense_ids
from starmart.operators.sizing import broadcast_if_small
from starmart.plans.warehouse import Warehouse
from starmart.schemas import Table
from starmart.sources.scratch import materialize
from starmart.star import Star

CUBE_DIMENSIONS = ["state_code", "gender", "origin", "birth_year"]
# Bit set in the `rolled_up` grouping ID when the state dimension is rolled up.
STATE_ROLLUP_BIT = 8
WORD_BITS = 64
CUBE = Table(
    "dashboard_cube",
    {
        "rolled_up": "bigint",
        "state_code": "string",
        "gender": "string",
        "origin": "string",
        "birth_year": "bigint",
        "births": "bigint",
        "names_used": "bigint",
    },
)


def _births(star: Star) -> DataFrame:
    """Pre-aggregate births, an additive measure, to the cube's finest grain and cube the sums.

    Facts are joined to their origin first, since aggregating by dimension member would barely
    reduce the row count.
    """
    births = F.sum("births").alias("births")
    base_totals = star.view().groupBy(CUBE_DIMENSIONS).agg(births)
    return base_totals.cube(CUBE_DIMENSIONS).agg(
        grouping_id().alias("rolled_up"), births
    )


def _count_distinct_names(star: Star) -> DataFrame:
    """Count distinct names for each cell of the cube.

    Distinct counts are non-additive, so each name is cubed separately, with its states encoded as
    a bitmap of 64-bit words. Each row holds one word, whose index replaces the state dimension.
    """
    state_bits = with_dense_ids(
        star.states.select("state_code").distinct(), "state_code", "at", -1
    )
    state_bits = materialize(
        state_bits.selectExpr(
            "state_code", f"at DIV {WORD_BITS} AS word", f"at % {WORD_BITS} AS bit"
        )
    )
    other_dims = CUBE_DIMENSIONS[1:]
    counts_per_bit = (
        count_if(getbit("states", lit(bit)) == 1) for bit in range(WORD_BITS)
    )
    counts = when(col("rolled_up") >= STATE_ROLLUP_BIT, array(count("*")))
    return (
        star._replace(states=star.states.join(state_bits, "state_code"))
        .named()
        .per_member(
            ["word", "gender", "birth_year"], expr("bit_or(1L << bit) AS states")
        )
        .transform(
            cube_per_item,
            "first_name",
            ["word", *other_dims],
            expr("bit_or(states) states"),
        )
        .groupBy("rolled_up", "word", *other_dims)
        .agg(counts.otherwise(array(*counts_per_bit)).alias("counts"))
        .select(
            "rolled_up",
            "word",
            *other_dims,
            posexplode("counts").alias("bit", "names_used"),
        )
        .join(broadcast_if_small(state_bits), ["word", "bit"], "left")
        .drop("word", "bit")
    )


def cube_births(star: Star) -> DataFrame:
    """Aggregate births and distinct names for all 16 grouping sets of state, gender, origin and year.

    `rolled_up` is a bitmask of the rolled-up dimensions: 8 state, 4 gender, 2 origin, 1 year.
    """
    star = star.dated()
    return (
        _births(star)
        .unionByName(
            _count_distinct_names(star).where("names_used > 0"),
            allowMissingColumns=True,
        )
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(F.sum("births").alias("births"), total("names_used").alias("names_used"))
    )


def publish_cube(warehouse: Warehouse) -> DataFrame:
    """Overwrite the stored cube. The previous version stays readable until the write completes."""
    warehouse.replace(CUBE, cube_births(warehouse.star()))
    return warehouse.read(CUBE)


def dashboard_cube(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish and return the aggregates for every combination of filters."""
    return publish_cube(Warehouse(spark, root).starting_from(data_dir))
