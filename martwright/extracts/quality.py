"""Data quality reports on typed extracts: late, duplicate and future-dated rows, and bad hashes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    element_at,
    expr,
    grouping,
    length,
    lit,
    lpad,
    md5,
    translate,
    when,
)

from martwright.functions.dates import seconds_between
from martwright.functions.rules import CARD_NUMBER_LENGTH
from martwright.operators.rows import union_all
from martwright.schemas import INT, TEXT, TIMESTAMP_NTZ
from martwright.sources.card_extracts import ORDERS_LAYOUT, CardExtracts


def late_rows(rows: DataFrame) -> DataFrame:
    """Count each file's on-time rows and the late, early and undated rows the daily run drops."""
    delays_df = rows.selectExpr("file_date", "datediff(file_date, load_date) AS delay")
    return delays_df.groupBy("file_date").agg(
        expr("count_if(delay = 0) AS on_time_rows"),
        expr("count_if(delay > 0) AS late_rows"),
        expr("count_if(delay < 0) AS early_rows"),
        expr("count_if(delay IS NULL) AS undated_rows"),
        expr("max(delay) FILTER (WHERE delay > 0) AS max_days_late"),
    )


def repeated_rows(rows: DataFrame) -> DataFrame:
    """Summarize duplicate rows per load date, comparing all columns except ``file_date``."""
    key_columns = [name for name in rows.columns if name != "file_date"]
    row_counts = rows.groupBy(*key_columns).agg(
        count("*").alias("copies"),
        expr("min(file_date) < max(file_date) AS across_files"),
    )
    return row_counts.groupBy("load_date").agg(
        F.sum("copies").alias("total_rows"),
        count("*").alias("distinct_rows"),
        F.max("copies").alias("max_copies"),
        count_if("across_files").alias("cross_file_sets"),
    )


def find_future_dated_events(extracts: CardExtracts) -> DataFrame:
    """Return statuses and transactions timestamped after the start (00:00) of their load date."""
    events = union_all(
        *(
            df.select(
                lit(layout.table).alias("entity"),
                "card_num",
                "load_date",
                col(layout.time_column).alias("event_time"),
            )
            for layout, df in extracts.with_layouts()
            if layout is not ORDERS_LAYOUT
        )
    )
    day_start = col("load_date").cast(TIMESTAMP_NTZ)
    event_time = col("event_time")
    future_events = events.where(event_time > day_start)
    return future_events.withColumn(
        "seconds_ahead", seconds_between(day_start, event_time)
    )


def audit_hashes(statuses: DataFrame) -> DataFrame:
    """Check each distinct pair of card number and stored hash, and restore lost leading zeros."""
    key_columns = ["card_num", "card_num_md5"]
    pair_counts = (
        statuses.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(count("*").alias("status_rows"))
    )
    stored_hash = col("card_num_md5")
    padded_card_num = lpad("card_num", CARD_NUMBER_LENGTH, "0")
    lowercase_hash = translate(stored_hash, "ABCDEF", "abcdef")
    is_short = length("card_num") < CARD_NUMBER_LENGTH
    verdict = (
        when(stored_hash == md5("card_num"), "ok")
        .when(lowercase_hash == md5("card_num"), "hash_case")
        .when(is_short & (lowercase_hash == md5(padded_card_num)), "lost_zeros")
        .otherwise("mismatch")
    )
    repaired_card_num = when(col("verdict") == "lost_zeros", padded_card_num).when(
        col("verdict") != "mismatch", col("card_num")
    )
    return pair_counts.withColumn("verdict", verdict).withColumn(
        "repaired_card_num", repaired_card_num
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's nulls, exact distinct count and string lengths in one scan per table."""
    return union_all(*(_profile_table(name, df) for name, df in tables.items()))


def _profile_table(table_name: str, rows: DataFrame) -> DataFrame:
    quoted_columns = [f"`{name}`" for name in rows.columns]
    string_columns = [
        f"`{column.name}`" for column in rows.schema if column.dataType == TEXT
    ]
    # One grouping set per column gives a row per column and value, with all other columns null.
    value_counts = rows.groupingSets(
        [[name] for name in quoted_columns], *quoted_columns
    ).agg(
        array_position(array(*map(grouping, quoted_columns)), 0)
        .cast(INT)
        .alias("_position"),
        count("*").alias("_rows"),
    )
    column_names = lit(rows.columns)
    value_stats = value_counts.select(
        element_at(column_names, col("_position")).alias("column_name"),
        expr(" OR ".join(f"{name} IS NOT NULL" for name in quoted_columns)).alias(
            "filled"
        ),
        expr(f"length(coalesce({', '.join([*string_columns, 'NULL'])})) AS length"),
        "_rows",
    )
    # Add a placeholder row per column so that empty tables still appear in the profile.
    placeholder_df = rows.sparkSession.tvf.explode(column_names).toDF("column_name")
    return (
        union_all(value_stats, placeholder_df)
        .groupBy(lit(table_name).alias("table_name"), "column_name")
        .agg(
            expr("zeroifnull(sum(_rows)) AS total_rows"),
            expr("zeroifnull(sum(_rows) FILTER (WHERE NOT filled)) AS null_rows"),
            count_if("filled").alias("distinct_values"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
        )
    )
