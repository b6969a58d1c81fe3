"""Reports on the run log.

Each report first aggregates the log to one row per mart and load date, so window partition sizes
are bounded by the number of days, regardless of how often a mart was rerun.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    expr,
    lead,
    size,
    sort_array,
    unix_date,
    when,
)

from martwright.monitoring.table import RUN_KEY

MART_AND_DAY = ["datamart_name", "load_date"]

_BASELINE_DAYS = 7
_MIN_BASELINE_DAYS = 4
_LATEST_RUN = "max(struct(created_at, total_rows))"


def daily_counts(log: DataFrame) -> DataFrame:
    """Return the latest ``total_rows`` per mart and load date.

    Log records with null fields are ignored, and ties are broken by the largest count.
    """
    latest_count = expr(f"{_LATEST_RUN}.total_rows AS total_rows")
    return (
        log.dropna(subset=[*RUN_KEY, "created_at"])
        .groupBy(*MART_AND_DAY)
        .agg(latest_count)
    )


def latest_runs(log: DataFrame) -> DataFrame:
    """Return the distinct run count, latest run and row count spread per mart and load date."""
    runs = log.dropna(subset=MART_AND_DAY).distinct()
    return runs.groupBy(*MART_AND_DAY).agg(
        count("*").alias("runs"),
        expr(f"{_LATEST_RUN}.total_rows AS total_rows"),
        F.max("created_at").alias("created_at"),
        (F.max("total_rows") - F.min("total_rows")).alias("count_spread"),
    )


def missing_days(log: DataFrame) -> DataFrame:
    """Find date gaps between each mart's first load date and the latest load date in the log."""
    load_dates = log.select(*MART_AND_DAY).dropna()
    end_date_exclusive = load_dates.agg(date_add(F.max("load_date"), 1)).scalar()
    next_load_date = lead("load_date").over(
        Window.partitionBy("datamart_name").orderBy("load_date")
    )
    intervals = load_dates.distinct().withColumn(
        "next_day", coalesce(next_load_date, end_date_exclusive)
    )
    return intervals.selectExpr(
        "datamart_name",
        "date_add(load_date, 1) AS gap_start",
        "date_sub(next_day, 1) AS gap_end",
        "datediff(next_day, load_date) - 1 AS missing_days",
    ).where("missing_days > 0")


def volume_alerts(log: DataFrame) -> DataFrame:
    """Return days whose row count is under half or over twice the mart's trailing 7-day median."""
    baseline_window = (
        Window.partitionBy("datamart_name")
        .orderBy(unix_date("load_date"))
        .rangeBetween(-_BASELINE_DAYS, -1)
    )
    # Cast to decimal so comparisons stay exact for counts beyond double precision.
    row_count = col("total_rows").cast("decimal(20,0)")
    median = expr("(week[(size(week) - 1) div 2] + week[size(week) div 2]) / 2")
    alert = when(row_count * 2 < median, "drop").when(row_count > median * 2, "spike")
    return (
        daily_counts(log)
        .withColumn("week", sort_array(collect_list(row_count).over(baseline_window)))
        .withColumn("alert", when(size("week") >= _MIN_BASELINE_DAYS, alert))
        .where("alert IS NOT NULL")
        .select(
            *MART_AND_DAY,
            "total_rows",
            median.cast("double").alias("baseline"),
            "alert",
        )
    )


def reconcile_row_counts(mart: DataFrame, log: DataFrame, mart_name: str) -> DataFrame:
    """Compare a mart's stored row count with its latest run's count for each logged load date."""
    logged_counts = (
        log.where(col("datamart_name") == mart_name)
        .groupBy("load_date")
        .agg(
            count("*").alias("runs"),
            expr(f"{_LATEST_RUN}.total_rows AS last_logged_rows"),
        )
    )
    return logged_counts.join(
        mart.groupBy("load_date").count(), "load_date", "left"
    ).selectExpr(
        *logged_counts.columns,
        "zeroifnull(count) AS lake_rows",
        "zeroifnull(count) <=> last_logged_rows AS consistent",
    )
