"""Top-N rows per key. Each task applies the limit before the shuffle, so hot keys stay small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key in the given order, numbered in ``position``.

    Spark applies the limit on both sides of the shuffle, as ``WindowGroupLimit``, for limits up
    to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", row_number).where(col("position") <= limit)


def latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key; nulls rank lowest."""
    return top_rows(df, keys, [desc(name) for name in order_by], 1).drop("position")
