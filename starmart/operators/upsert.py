"""Upsert by key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when


def upsert(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Upsert `source_df` into `target_df` on `key` and return the merged rows.

    Keys must be unique on both sides. `outcome` is 'inserted', 'updated', 'unchanged', or 'kept'
    for target rows with no matching source row.
    """
    values = struct(*(column for column in target_df.columns if column != key))
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        target_df.select(key, values.alias("old"))
        .join(source_df.select(key, values.alias("new")), key, "full")
        .select(key, coalesce(new, old).alias("member"), outcome.alias("outcome"))
        .select(key, "member.*", "outcome")
    )
