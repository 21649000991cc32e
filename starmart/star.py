"""The star schema as DataFrames: the fact table and its three dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from starmart.functions.measures import zero_if_null
from starmart.functions.rules import year_of_date
from starmart.operators.constraints import with_has_member
from starmart.operators.joins import lookup_join
from starmart.operators.sizing import broadcast_if_small
from starmart.schemas import STAR_TABLES
from starmart.seeds import ANONYMIZED_STATE_ID
from starmart.sources.tables import read_tables


class Star(NamedTuple):
    """The fact and dimension tables, with filter helpers and three join strategies.

    States and genders are static. The name dimension grows with the data, so joining it may shuffle
    the whole fact table. `view` performs that join; `per_member` and `checked` are cheaper options
    for reports that do not need it.
    """

    names: DataFrame
    states: DataFrame
    genders: DataFrame
    facts: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, root: str | None = None) -> Star:
        """Read the star schema from the warehouse at `root` if given, else from `data_dir`."""
        return cls(*read_tables(spark, data_dir, *STAR_TABLES, root=root))

    def by_name(self) -> dict[str, DataFrame]:
        return {table.name: df for table, df in zip(STAR_TABLES, self)}

    def where(self, **conditions: Column | str) -> Star:
        """Filter any of the four tables before joining, e.g. `star.where(names=...)`."""
        return self._replace(
            **{
                table: getattr(self, table).where(condition)
                for table, condition in conditions.items()
            }
        )

    def dated(self) -> Star:
        """Prepare facts for time-series reports: drop null dates and fill null births with 0."""
        facts_df = self.facts.where("year_date IS NOT NULL").withColumn(
            "births", zero_if_null("births")
        )
        return self._replace(facts=facts_df)

    def located(self) -> Star:
        """Exclude the anonymized state."""
        return self.where(states=col("state_id") != ANONYMIZED_STATE_ID)

    def named(self) -> Star:
        """Exclude name dimension members with a null first_name."""
        return self.where(names=isnotnull("first_name"))

    def view(self) -> DataFrame:
        """Denormalize the facts by inner joining all three dimensions, and add birth_year."""
        return self._with_static_members(lookup_join(self.facts, self.names, "name_id"))

    def per_member(
        self, group_cols: Sequence[str | Column], measure: Column
    ) -> DataFrame:
        """Aggregate facts with valid foreign keys by name_id and `group_cols`, then join names.

        Pre-aggregating avoids join skew: even the most frequent name contributes only a few rows.
        """
        facts_df = self._with_static_members(self.facts)
        return (
            facts_df.groupBy("name_id", *group_cols)
            .agg(measure)
            .join(self.names, "name_id")
        )

    def summed(self, *group_cols: str | Column) -> DataFrame:
        """Sum births by name_id and `group_cols`."""
        return self.per_member(group_cols, F.sum("births").alias("births"))

    def checked(self) -> DataFrame:
        """Return all facts with state, gender and birth_year.

        The `resolve` column flags facts whose foreign keys all match a dimension row.
        """
        facts_df = with_has_member(self.facts, self.names, "name_id")
        has_valid_keys = expr(
            "has_member AND state_code IS NOT NULL AND gender IS NOT NULL"
        )
        return self._with_static_members(facts_df, "left").withColumn(
            "resolve", has_valid_keys
        )

    def _with_static_members(
        self, facts_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return (
            facts_df.join(broadcast_if_small(self.states), "state_id", how)
            .join(broadcast_if_small(self.genders), "gender_id", how)
            .withColumn("birth_year", year_of_date())
        )
