"""Track extract file arrivals based on file names."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    regexp_extract,
    sequence,
)

from martwright.operators.rows import with_computed_once
from martwright.schemas import DATE
from martwright.sources.card_extracts import (
    FILE_NAME_PATTERN,
    ORDERS_LAYOUT,
    STATUSES_LAYOUT,
    TRANSACTIONS_LAYOUT,
)

# Calendar start date used when no order file has landed yet.
DEFAULT_FIRST_DAY = date(2024, 8, 1)

_ARRIVAL_FLAGS = {
    "has_cards": ORDERS_LAYOUT,
    "has_status": STATUSES_LAYOUT,
    "has_transactions": TRANSACTIONS_LAYOUT,
}


def filter_extract_files(df: DataFrame) -> DataFrame:
    """Keep rows with a valid extract ``file_name`` and add ``entity`` and ``file_date``."""
    anchored_pattern = rf"\A{FILE_NAME_PATTERN}\z"
    return with_computed_once(
        df,
        entity=regexp_extract("file_name", anchored_pattern, 1),
        file_date=regexp_extract("file_name", anchored_pattern, 2).try_cast(DATE),
    ).where("file_date IS NOT NULL")


def build_arrival_calendar(
    files: DataFrame, default_first_day: date = DEFAULT_FIRST_DAY
) -> DataFrame:
    """Flag which of the three files have arrived for each day since the first order file."""
    arrivals_df = (
        filter_extract_files(files.select("file_name").distinct())
        .groupBy("file_date")
        .agg(
            *(
                bool_or(col("entity") == layout.entity).alias(flag)
                for flag, layout in _ARRIVAL_FLAGS.items()
            )
        )
    )
    start_date = coalesce(
        expr("min(file_date) FILTER (WHERE has_cards)"), lit(default_first_day)
    )
    date_range_df = arrivals_df.agg(
        sequence(start_date, greatest(start_date, F.max("file_date"))).alias("days")
    )
    return (
        date_range_df.select(explode("days").alias("file_date"))
        .join(arrivals_df, "file_date", "left")
        .fillna(False)
        .withColumn("ready", expr(" AND ".join(_ARRIVAL_FLAGS)))
    )
