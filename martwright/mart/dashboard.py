"""Aggregates for the mart dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from martwright.functions.dates import year_month
from martwright.operators.rows import union_all


def mart_totals(mart: DataFrame) -> DataFrame:
    """Roll up row, distinct card, issued and high-spend counts by day, by month and overall."""
    # A rollup of empty input has no grand total, so add an all-null row that affects no counts.
    placeholder = mart.sparkSession.range(1, numPartitions=1).select()
    padded_mart = union_all(mart, placeholder).withColumn(
        "year_month", year_month(col("load_date"))
    )
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'day' WHEN 1 THEN 'month' ELSE 'all' END"
    )
    totals = padded_mart.rollup("year_month", "load_date").agg(
        level.alias("level"),
        count("card_num").alias("mart_rows"),
        count_distinct("card_num").alias("card_count"),
        count_if("status_flag").alias("issued_rows"),
        count_if("transaction_level").alias("high_rows"),
    )
    return totals.where("mart_rows > 0 OR level = 'all'").select(
        "level",
        "year_month",
        "load_date",
        "mart_rows",
        "card_count",
        "issued_rows",
        "high_rows",
    )
