"""Compare names by popularity over time, using clustering and nearest-neighbour search.

Births are aggregated by period first, so even the most frequent name collects at most one array
element per valid year.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    explode,
    floor,
    lit,
    max_by,
    sort_array,
    sqrt,
    struct,
    transform,
)

from starmart.analysis.cells import sum_births_by, filter_male_female
from starmart.functions.rules import decade_start
from starmart.operators.kmeans import refine_clusters
from starmart.operators.neighbours import nearest_neighbours
from starmart.schemas import NATIONAL_NAMES
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_table


def cluster_names_by_decade(national: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Cluster names by the distribution of their births across decades.

    k-means is initialized from the names' peak decades, so the result is deterministic and never
    worse than that initial assignment.
    """
    history = sort_array(collect_list(struct("decade", "births")))
    names = materialize(
        sum_births_by(
            filter_male_female(national), "first_name", decade_start().alias("decade")
        )
        .groupBy("first_name")
        .agg(
            F.sum("births").alias("total_births"),
            max_by("decade", struct("births", -col("decade"))).alias("peak"),
            history.alias("history"),
        )
    )
    # Safe to collect: valid years span at most 900 decades.
    distinct_decades = names.select(explode("history.decade")).distinct()
    decades = sorted(decade for (decade,) in distinct_decades.collect())

    def to_index(decade: Column) -> Column:
        return (array_position(lit(decades).cast("array<bigint>"), decade) - 1).cast(
            "int"
        )

    def to_sparse_entry(decade_total: Column) -> Column:
        share = decade_total["births"] / col("total_births")
        return struct(
            to_index(decade_total["decade"]).alias("axis"), share.alias("value")
        )

    points = names.withColumn("point", transform("history", to_sparse_entry))
    initial_id = floor(
        to_index(col("peak")) * num_clusters / max(len(decades), num_clusters)
    )
    cluster_id = refine_clusters(points, initial_id, num_clusters, len(decades))
    return points.select("first_name", "total_births", cluster_id.alias("cluster_id"))


def find_similar_curves(
    national: DataFrame, count: int = 5, tolerance: float = 0.02
) -> DataFrame:
    """Find each name's nearest neighbours by cosine similarity of yearly births.

    For every name and rank, the similarity is within `tolerance` of the exact result.
    """
    births = col("births").cast("double")
    point = struct(col("birth_year").cast("int").alias("year"), "births")
    curves = (
        sum_births_by(filter_male_female(national), "first_name", "birth_year")
        .groupBy("first_name")
        .agg(
            sort_array(collect_list(point)).alias("curve"),
            sqrt(F.sum(births * births)).alias("length"),
        )
        .selectExpr(
            "first_name AS id",
            "curve.year AS axes",
            "transform(curve.births, births -> births / length) AS weights",
        )
    )
    matches = nearest_neighbours(curves, count, tolerance)
    return matches.toDF("first_name", "place", "similar_name", "similarity")


def name_trend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each name to one of eight trend clusters."""
    return cluster_names_by_decade(read_table(spark, data_dir, NATIONAL_NAMES))


def similar_trend_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each name, return the five other names with the most similar yearly trends."""
    return find_similar_curves(read_table(spark, data_dir, NATIONAL_NAMES))
