"""Card spend and retention. Windows run on data pre-aggregated by card and day or week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, unix_date

from martwright.functions.dates import week_start
from martwright.schemas import DATE, INT, MONEY_TOTAL


def compute_rolling_spend(transactions: DataFrame) -> DataFrame:
    """Compute daily, trailing seven-day and cumulative spend per card, ignoring duplicate rows."""
    daily = (
        transactions.select("card_num", "amount", "transaction_datetime")
        .dropna()
        .distinct()
        .groupBy("card_num", col("transaction_datetime").cast(DATE).alias("spend_date"))
        .agg(
            count("*").alias("day_count"),
            F.sum("amount").cast(MONEY_TOTAL).alias("day_amount"),
        )
    )
    card_window = Window.partitionBy("card_num").orderBy("day_number")
    windows = {
        "week_amount": card_window.rangeBetween(-6, 0),
        "running_amount": card_window.rowsBetween(Window.unboundedPreceding, 0),
    }
    sums = {
        name: F.sum("day_amount").over(w).cast(MONEY_TOTAL)
        for name, w in windows.items()
    }
    with_day_number = daily.withColumn("day_number", unix_date("spend_date"))
    return with_day_number.withColumns(sums).drop("day_number")


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Group cards into cohorts by week of first use and compute the fraction active each week."""
    active_weeks = (
        transactions.select(
            "card_num", week_start(col("transaction_datetime")).alias("week")
        )
        .dropna()
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("card_num")))
    )
    week_number = (datediff("week", "cohort_week") / 7).cast(INT).alias("week_number")
    # Every card in a cohort is active in week 0, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_cards").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks.groupBy("cohort_week", week_number)
        .agg(count("*").alias("active_cards"))
        .withColumn("cohort_cards", cohort_size)
        .withColumn("retention", col("active_cards") / col("cohort_cards"))
    )
