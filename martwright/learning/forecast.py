"""Forecast each mart's daily row count from its trend and weekly seasonality.

The model is ``ln(1 + rows) = weekday level + slope * day``. All marts are fitted at once using
medians, which are robust to failed runs and outliers. Each mart has one count per day, so window
partitions are bounded by the number of days.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    map_from_entries,
    median,
    sequence,
    struct,
    try_divide,
    try_element_at,
    weekday,
    zeroifnull,
)

from martwright.monitoring.reports import MART_AND_DAY, daily_counts

# Lags used to estimate the slope, measured in observations of the same weekday.
_SLOPE_LAGS = (3, 6, 9)
# Keeps the forecast finite if the trend diverges: e**44 exceeds any count the run log can store.
_MAX_LOG_VOLUME = 44.0


def forecast_volumes(
    run_log_df: DataFrame,
    start_date: date,
    horizon_days: int = 14,
    min_observations: int = 28,
) -> DataFrame:
    """Return forecast and actual row counts from ``start_date``, fitting on earlier data only."""
    counts_df = daily_counts(run_log_df)
    models_df = fit_volumes(counts_df.where(col("load_date") < start_date), start_date)
    horizon = sequence(
        lit(start_date), lit(start_date + timedelta(days=horizon_days - 1))
    )
    level = coalesce(
        try_element_at("weekday_levels", weekday("load_date")), "mean_level"
    )
    log_volume = level + col("slope") * datediff("load_date", lit(start_date))
    forecast = expm1(least(greatest(log_volume, lit(0.0)), lit(_MAX_LOG_VOLUME)))
    return (
        models_df.where(col("counts") >= min_observations)
        .withColumn("load_date", explode(horizon))
        .join(counts_df.where(col("load_date") >= start_date), MART_AND_DAY, "left")
        .select(
            *MART_AND_DAY,
            col("total_rows").alias("actual_rows"),
            forecast.alias("forecast_rows")
        )
    )


def fit_volumes(counts_df: DataFrame, origin: date) -> DataFrame:
    """Return one row per mart with its fitted ``slope`` and ``weekday_levels`` as of ``origin``."""
    points_df = counts_df.select(
        "datamart_name",
        weekday("load_date").alias("weekday"),
        datediff("load_date", lit(origin)).alias("x"),
        log1p(greatest("total_rows", lit(0))).alias("y"),
    ).repartition("datamart_name")

    weekday_window = Window.partitionBy("datamart_name", "weekday").orderBy("x")
    delta_y, delta_x = (
        sum(
            zeroifnull(col(axis) - F.lag(axis, lag).over(weekday_window))
            for lag in _SLOPE_LAGS
        )
        for axis in "yx"
    )
    slope = zeroifnull(median("local_slope").over(Window.partitionBy("datamart_name")))
    weekday_stats_df = (
        points_df.withColumn("local_slope", try_divide(delta_y, delta_x))
        .withColumn("slope", slope)
        .groupBy("datamart_name", "weekday")
        .agg(
            expr("median(y - slope * x) AS level"),
            F.max("slope").alias("slope"),
            count("*").alias("counts"),
        )
    )
    return weekday_stats_df.groupBy("datamart_name").agg(
        map_from_entries(collect_list(struct("weekday", "level"))).alias(
            "weekday_levels"
        ),
        avg("level").alias("mean_level"),
        F.max("slope").alias("slope"),
        F.sum("counts").alias("counts"),
    )
