"""Top-N selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `place`.

    Spark rewrites the row number filter as a per-task limit applied before the shuffle (for `n` up
    to 1,000), so a large group is never shuffled in full to a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return (
        df.withColumn("place", row_number)
        .where(col("place") <= n)
        .withColumn("place", col("place").cast("bigint"))
    )


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows overall, with a 1-based row number in `place`.

    The limit is applied first, so the unpartitioned window processes at most `n` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).withColumn("place", row_number)
