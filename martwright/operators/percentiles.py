"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from martwright.operators.rows import union_all
from martwright.operators.timeline import Timeline
from martwright.workspace import materialize


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return ``value_count`` and the requested nearest-rank percentiles for each key."""
    histogram = materialize(
        df.dropna(subset=value_col).groupBy(*keys, value_col).count()
    )
    # A key's total row has a null value, so it sorts first and is forward-filled to the other rows.
    totals = histogram.groupBy(*keys).agg(F.sum("count").alias("total"))
    ranked = Timeline(histogram, keys, [value_col]).annotate(
        union_all(histogram, totals),
        previous={"value_count": col("total")},
        running={"rank": col("count")},
    )
    percentile_exprs = (
        expr(
            f"min(`{value_col}`) FILTER (WHERE 100 * rank >= {percent} * value_count) AS `{name}`"
        )
        for name, percent in percentiles.items()
    )
    return ranked.groupBy(*keys).agg(
        F.max("value_count").alias("value_count"), *percentile_exprs
    )
