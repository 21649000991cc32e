"""Spelling variant analysis for first names.

Two names are linked if their lowercase forms are within an edit distance of one code point.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lower, struct, xxhash64

from starmart.analysis.cells import sum_births_by
from starmart.functions.measures import total
from starmart.functions.rules import is_countable, is_valid_name
from starmart.functions.text import edit_pattern, edit_pattern_indices, normalize_name
from starmart.operators.constraints import find_duplicate_keys
from starmart.operators.graphs import connected_components, nearest_seeds
from starmart.operators.joins import lookup_join
from starmart.operators.sizing import spread_out
from starmart.schemas import FACTS, NAMES, ORIGIN_NAMES
from starmart.sources.scratch import materialize
from starmart.sources.tables import union_sources, read_sources, read_tables


def _get_shared_edit_patterns(spellings: DataFrame) -> DataFrame:
    """Return each distinct first_name with every edit `pattern` it may share with another name.

    Names that share a pattern are all linked, so the pairs need not be enumerated. Nearly all
    patterns match only one name. These are filtered out by hash, which is much cheaper to shuffle
    than text.
    """
    lower_name = col("form")
    pattern = edit_pattern(lower_name, col("step"))
    pattern_hashes = (
        spread_out(spellings.select("first_name"))
        .withColumn("form", lower("first_name"))
        .withColumn("step", explode(edit_pattern_indices(lower_name)))
        .select("first_name", "step", xxhash64(pattern).alias("hash"))
    )
    shared_hashes = materialize(
        find_duplicate_keys(pattern_hashes, ["hash"]).select("hash")
    )
    return materialize(
        lookup_join(pattern_hashes, shared_hashes, "hash", "left_semi")
        .withColumn("form", lower("first_name"))
        .select("first_name", pattern.alias("pattern"))
    )


def cluster_spelling_variants(state_df: DataFrame, national_df: DataFrame) -> DataFrame:
    """Assign each spelling in either source to a family: a connected component of linked names.

    A family is named after its first member in code point order. Only national births are counted.
    """
    has_national_births = (col("source") == "national") & (col("births") > 0)
    spellings = materialize(
        union_sources(state_df, national_df)
        .where(is_valid_name())
        .groupBy("first_name")
        .agg(total("births", has_national_births).alias("births"))
    )
    patterns = _get_shared_edit_patterns(spellings)
    min_names = patterns.groupBy("pattern").agg(F.min("first_name").alias("smallest"))
    roots = connected_components(
        lookup_join(patterns, min_names, "pattern").select("first_name", "smallest")
    )
    members = spellings.join(
        roots.toDF("first_name", "root"), "first_name", "left"
    ).withColumn("family_name", coalesce("root", "first_name"))
    families = members.groupBy("family_name").agg(
        count("*").alias("family_size"), F.sum("births").alias("family_births")
    )
    return lookup_join(members, families, "family_name").select(
        "first_name", "family_name", "family_size", "family_births"
    )


def family_births(families: DataFrame, national_df: DataFrame) -> DataFrame:
    """Return national births, spelling count, and top spelling with its share, per family and year.

    This shows whether a name that appears to be declining is only shifting to another spelling.
    """
    family_lookup = materialize(families.select("first_name", "family_name"))
    top_spelling = F.min(struct(-col("births"), "first_name"))["first_name"]
    return (
        sum_births_by(national_df.where(is_countable()), "first_name", "birth_year")
        .join(family_lookup, "first_name")
        .groupBy("family_name", "birth_year")
        .agg(
            F.sum("births").alias("births"),
            count("*").alias("spellings"),
            top_spelling.alias("top_spelling"),
            (F.max("births") / F.sum("births")).alias("top_share"),
        )
    )


def find_reachable_names(names: DataFrame, origin_names: DataFrame) -> DataFrame:
    """Return the names reachable from the origin list, with the nearest listed name and hop count."""
    valid_names = names.where(is_valid_name())
    seeds = origin_names.where(is_valid_name()).select("first_name").distinct()
    spellings = valid_names.select("first_name").union(seeds).distinct()
    memberships = _get_shared_edit_patterns(spellings).toDF("node", "clique")
    reachable = nearest_seeds(memberships, seeds).toDF(
        "first_name", "listed_name", "hops"
    )
    matched = lookup_join(valid_names, reachable, "first_name")
    return matched.select("name_id", "first_name", "hops", "listed_name")


def find_near_misses(
    names: DataFrame, origin_names: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return the names that match the origin list only after normalization, with their births.

    Normalization covers case, padding and Unicode form.
    """
    spellings = origin_names.select("first_name").distinct()
    normalized_lookup = (
        spellings.withColumn("form", normalize_name("first_name"))
        .groupBy("form")
        .agg(F.min("first_name").alias("list_name"), count("*").alias("list_spellings"))
    )
    unmatched = lookup_join(names, spellings, "first_name", "left_anti")
    unmatched = materialize(unmatched.withColumn("form", normalize_name("first_name")))
    births = facts.groupBy("name_id").agg(F.sum("births").alias("births"))
    return (
        lookup_join(unmatched, normalized_lookup, "form")
        .join(births, "name_id", "left")
        .select("name_id", "first_name", "list_name", "list_spellings", "births")
        .fillna({"births": 0})
    )


def spelling_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spellings from both sources into families of variants."""
    return cluster_spelling_variants(*read_sources(spark, data_dir))


def name_family_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly births per spelling family."""
    state_df, national_df = read_sources(spark, data_dir)
    return family_births(cluster_spelling_variants(state_df, national_df), national_df)


def origin_variant_reach(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the names that are on the origin list or are spelling variants of a listed name."""
    return find_reachable_names(
        *read_tables(spark, data_dir, NAMES, ORIGIN_NAMES, root=root)
    )


def origin_near_misses(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the names that match the origin list only after normalization."""
    return find_near_misses(
        *read_tables(spark, data_dir, NAMES, ORIGIN_NAMES, FACTS, root=root)
    )
