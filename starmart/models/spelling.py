"""Predict a name's origin or majority gender from its spelling.

A name is held out of training if its MD5 starts with 0, 1 or 2. This gives a deterministic holdout
set of about a fifth of the names, for evaluating a model on unseen data.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    left,
    lit,
    md5,
    right,
    substring,
    when,
)

from starmart.functions.measures import total
from starmart.functions.rules import fails
from starmart.functions.text import lower_and_trim
from starmart.operators.joins import lookup_join
from starmart.operators.sizing import materialize_for_size_stats
from starmart.schemas import NATIONAL_NAMES, ORIGIN_NAMES
from starmart.seeds import GENDER_DOMAIN
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_sources, read_table, read_tables

# Feature hashing keeps the model size fixed regardless of the number of names.
NUM_FEATURES = 1 << 16
SUFFIX_LENGTHS = (1, 2, 3, 4)
PREFIX_LENGTHS = (1, 2)
# L2 penalty, expressed as a number of training names. Its effect shrinks as the training set grows.
PRIOR_STRENGTH = 3.0


def _is_holdout() -> Column:
    return substring(md5("first_name"), 1, 1).isin("0", "1", "2")


def _affix_features() -> Column:
    name = lower_and_trim("first_name")
    suffixes = (concat(right(name, lit(length)), lit("$")) for length in SUFFIX_LENGTHS)
    prefixes = (concat(lit("^"), left(name, lit(length))) for length in PREFIX_LENGTHS)
    return array(*suffixes, *prefixes)


def score_spellings(names: DataFrame, label: Column) -> DataFrame:
    """Add `held_out` and `score`, the probability that `label` is true given only first_name.

    Trains a logistic regression on the prefixes and suffixes of labelled names not held out.
    """
    names = materialize(names.withColumn("held_out", _is_holdout()))
    hashing_tf = HashingTF(
        numFeatures=NUM_FEATURES, inputCol="traits", outputCol="features"
    )
    featurized = hashing_tf.transform(names.withColumn("traits", _affix_features()))
    training = featurized.withColumn("label", label.cast("double")).where(
        "NOT held_out AND label IS NOT NULL"
    )
    row_count, positive_rate = training.agg(count("*"), avg("label")).first()
    if positive_rate in (None, 0.0, 1.0):
        return names.withColumn(
            "score", lit(0.5 if positive_rate is None else positive_rate)
        )
    model = LogisticRegression(
        regParam=PRIOR_STRENGTH / row_count, standardization=False, maxIter=50, tol=1e-4
    ).fit(training)
    score = vector_to_array("probability")[1]
    return model.transform(featurized).select(*names.columns, score.alias("score"))


def suggest_origins(national: DataFrame, origin_names: DataFrame) -> DataFrame:
    """Score each national name by how closely its spelling resembles names on the origin list."""
    listed_names = (
        origin_names.select("first_name").distinct().withColumn("is_listed", lit(True))
    )
    names = (
        national.select("first_name")
        .dropna()
        .distinct()
        .join(listed_names, "first_name", "left")
        .fillna({"is_listed": False})
    )
    return score_spellings(names, col("is_listed"))


def predict_genders(national: DataFrame) -> DataFrame:
    """Return each national name's majority gender (null on a tie) and spelling-based prediction."""
    has_births = col("births") > 0
    female, male = (
        total("births", has_births & (col("gender") == code)) for code in "FM"
    )
    names = (
        national.where("first_name IS NOT NULL")
        .groupBy("first_name")
        .agg(when(female > male, "F").when(male > female, "M").alias("usual_gender"))
    )
    return (
        score_spellings(names, col("usual_gender") == "F")
        .withColumn("predicted_gender", when(col("score") >= 0.5, "F").otherwise("M"))
        .withColumnRenamed("score", "female_score")
    )


def resolve_genders(state: DataFrame, national: DataFrame) -> DataFrame:
    """Impute a resolved_gender for each state row with a non-null name and an invalid gender.

    `basis` records the first available source: the gender 'code' after normalizing case and
    padding, the name's national 'usage', or its 'spelling'.
    """
    in_domain = col("gender").isin(*GENDER_DOMAIN)
    invalid = materialize_for_size_stats(
        state.where(isnotnull("first_name") & fails(in_domain))
    )
    names = national.unionByName(invalid.select("first_name"), allowMissingColumns=True)
    normalized = coalesce(
        *(
            when(lower_and_trim("gender") == code.lower(), code)
            for code in GENDER_DOMAIN
        )
    )
    basis = when(normalized.isNotNull(), "code").when(
        isnotnull("usual_gender"), "usage"
    )
    return lookup_join(invalid, predict_genders(names), "first_name").select(
        *state.columns,
        coalesce(normalized, "usual_gender", "predicted_gender").alias(
            "resolved_gender"
        ),
        basis.otherwise("spelling").alias("basis"),
    )


def name_origin_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each name belongs on the origin list."""
    return suggest_origins(*read_tables(spark, data_dir, NATIONAL_NAMES, ORIGIN_NAMES))


def name_gender_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each name's gender from its spelling."""
    return predict_genders(read_table(spark, data_dir, NATIONAL_NAMES))


def unknown_gender_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state rows the loader rejects for invalid gender, each with its most likely gender."""
    return resolve_genders(*read_sources(spark, data_dir))
