"""Sessionization using mergeable spans, so late events can extend or merge earlier sessions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, count_if, lit

from martwright.functions.dates import interval_since_epoch


def event_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events into one span per key and time bucket of length ``gap``.

    Events in the same bucket always belong to the same session. A key's span count is bounded by
    the number of buckets, regardless of how many events it has.
    """
    bucket = call_function("div", interval_since_epoch(col(time_col)), lit(gap))
    bucketed = events.dropna(subset=[*keys, time_col]).withColumn("_span", bucket)
    return _aggregate_spans(bucketed, keys, time_col, time_col, count("*"))


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "_opens", col("session_start") - max_previous_end > lit(gap)
    )
    numbered = flagged.withColumn("_span", count_if("_opens").over(window))
    return _aggregate_spans(
        numbered, keys, "session_start", "session_end", F.sum("event_count")
    )


def _aggregate_spans(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, count_expr: Column
) -> DataFrame:
    spans = df.groupBy(*keys, "_span").agg(
        F.min(start_col).alias("session_start"),
        F.max(end_col).alias("session_end"),
        count_expr.alias("event_count"),
    )
    return spans.drop("_span")
