"""Rolling payment velocity metrics for burst detection.

Time is split into buckets (``slot``) as long as the lookback period, so a payment's lookback spans
at most its own bucket and the previous one. Windows are partitioned by user and bucket, which
spreads high-volume users across many tasks without having to detect skewed keys first.

Spark recomputes a sliding frame for every row, which is quadratic in the size of a burst.
Rolling totals are instead computed as the difference of running totals, which is linear.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    lag,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from martwright.functions.dates import interval_since_epoch
from martwright.operators.rows import union_all
from martwright.schemas import MONEY_TOTAL

_MICROSECOND = timedelta(microseconds=1)


def recent_activity(
    payments: DataFrame, period: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return each payment with its user's count and same-currency total over the trailing period.

    ``previous_ts`` is the time of the user's latest strictly earlier payment, regardless of age.
    """
    period_us = period // _MICROSECOND
    epoch_us = call_function(
        "div", interval_since_epoch(col("payment_ts")), lit(_MICROSECOND)
    )
    bucketed_df = (
        payments.select("transaction_id", "user_id", "payment_ts", "currency", "amount")
        .dropna(subset=["user_id", "payment_ts"])
        .withColumns(
            {"micros": epoch_us, "own_slot": epoch_us - pmod(epoch_us, period_us)}
        )
    )
    exploded_df = bucketed_df.withColumn(
        "slot", explode(array("own_slot", col("own_slot") + period_us))
    )
    partitioned_df = union_all(
        exploded_df, _last_payment_before_bucket(bucketed_df)
    ).repartition("user_id", "slot")

    user_window = Window.partitionBy("user_id", "slot").orderBy("micros")
    currency_window = Window.partitionBy("user_id", "slot", "currency").orderBy(
        "micros"
    )

    def cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
        return window.rangeBetween(Window.unboundedPreceding, offset)

    def rolling_total(agg: Column, window: WindowSpec) -> Column:
        return agg.over(window) - zeroifnull(
            agg.over(cumulative_frame(window, -period_us - 1))
        )

    has_amount = rolling_total(count("amount"), currency_window) > 0
    metrics = {
        "hour_count": rolling_total(count("own_slot"), user_window),
        "hour_amount": when(
            has_amount, rolling_total(F.sum("amount"), currency_window)
        ).cast(MONEY_TOTAL),
        "previous_ts": F.max("payment_ts").over(cumulative_frame(user_window, -1)),
    }
    metrics_df = partitioned_df.withColumns(metrics).where("slot = own_slot")
    return metrics_df.select("transaction_id", "user_id", "payment_ts", *metrics)


def _last_payment_before_bucket(bucketed_df: DataFrame) -> DataFrame:
    """For each time bucket in which a user paid, return the time of their last payment before it.

    There is at most one row per user and bucket, which bounds the size of each user's window.
    """
    by_bucket = bucketed_df.groupBy("user_id", col("own_slot").alias("slot"))
    latest_df = by_bucket.agg(
        struct(*(F.max(c).alias(c) for c in ("payment_ts", "micros"))).alias("last")
    )
    previous = lag("last").over(Window.partitionBy("user_id").orderBy("slot"))
    return (
        latest_df.withColumn("last", previous)
        .dropna()
        .select("user_id", "slot", "last.*")
    )
