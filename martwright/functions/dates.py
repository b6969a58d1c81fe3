"""Date and ``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` first convert to the session time zone,
which shifts timestamps around DST transitions. Interval arithmetic does not.
"""

from collections.abc import Collection, Iterable
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    trunc,
    unix_micros,
    year,
)

from martwright.schemas import DATE, LONG, TIMESTAMP_NTZ


def time_literal(moment: datetime) -> Column:
    return lit(moment.isoformat(sep=" ")).cast(TIMESTAMP_NTZ)


def date_array_literal(dates: Iterable[date]) -> Column:
    """Return the dates as an array literal."""
    return expr(f"CAST(array({_format_date_literals(dates)}) AS array<date>)")


def create_dates_df(spark: SparkSession, dates: Iterable[date]) -> DataFrame:
    """Create a DataFrame with the given dates in a ``load_date`` column."""
    return spark.createDataFrame(
        pa.table({"load_date": pa.array(sorted(dates), pa.date32())})
    )


def create_date_range_df(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Generate one ``load_date`` row per day in the inclusive range, using ``spark.range``."""
    offsets_df = spark.range((end - start).days + 1)
    return offsets_df.select(
        date_add(lit(start), col("id").cast("int")).alias("load_date")
    )


def is_in_dates(dates: Collection[date], column: str = "load_date") -> Column:
    """Check whether the column's value is one of the given dates."""
    return expr(
        f"`{column}` IN ({_format_date_literals(sorted(dates))})" if dates else "false"
    )


def days_between(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def year_month(moment: Column) -> Column:
    """Return the year and month as a ``yyyyMM`` integer, such as 202407."""
    return year(moment) * 100 + month(moment)


def week_start(moment: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(moment.cast(DATE), "week")


def hour_start(moment: Column) -> Column:
    return moment.cast(DATE).cast(TIMESTAMP_NTZ) + make_dt_interval(hours=hour(moment))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, assuming ``start <= end``."""
    return (end - start).cast(LONG)


def interval_since_epoch(moment: Column) -> Column:
    """Return the interval from the Unix epoch to the timestamp."""
    return moment - time_literal(datetime(1970, 1, 1))


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant to a ``TIMESTAMP_NTZ`` in UTC."""
    elapsed = lit(timedelta(microseconds=1)) * unix_micros(instant)
    return time_literal(datetime(1970, 1, 1)) + elapsed


def _format_date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
