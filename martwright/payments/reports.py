"""Dashboard reports on the staging table. Amounts are never summed across currencies."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    when,
    zeroifnull,
)

from martwright.functions.rules import PAYMENT_METHODS, used_voucher
from martwright.operators.ranking import top_rows
from martwright.schemas import DATE, INT, MONEY_TOTAL


def dashboard_totals(payments_df: DataFrame) -> DataFrame:
    """Aggregate payments per currency over a cube of day, country and payment method.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for day, 2 for country, 1 for method.
    """
    dims = ("payment_date", "country", "payment_method")
    grouping_sets = [
        ("currency", *cols)
        for n in range(len(dims) + 1)
        for cols in combinations(dims, n)
    ]
    dated_df = payments_df.withColumn("payment_date", col("payment_ts").cast(DATE))
    totals_df = dated_df.groupingSets(grouping_sets, "currency", *dims).agg(
        grouping_id().cast(INT).alias("rolled_up"),
        count("*").alias("payment_count"),
        count_distinct("user_id").alias("user_count"),
        F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
    )
    return totals_df.select(
        "rolled_up", *(name for name in totals_df.columns if name != "rolled_up")
    )


def top_merchants(payments_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top merchants by revenue for each country and currency."""
    market_cols = ["country", "currency"]
    revenue_df = (
        payments_df.dropna(subset=[*market_cols, "merchant_name", "amount"])
        .groupBy(*market_cols, "merchant_name")
        .agg(
            F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
            count("*").alias("payment_count"),
        )
    )
    ranked_df = top_rows(
        revenue_df, market_cols, [desc("total_amount"), "merchant_name"], top_n
    )
    return ranked_df.select(
        *market_cols, "position", "merchant_name", "total_amount", "payment_count"
    )


def affiliate_totals(payments_df: DataFrame) -> DataFrame:
    """Aggregate payment count, voucher usage and revenue by method per affiliate and currency."""

    def sum_amount_if(name: str, condition: Column) -> Column:
        total = zeroifnull(F.sum(when(condition, col("amount"))))
        return total.cast(MONEY_TOTAL).alias(f"{name}_amount")

    method = col("payment_method")
    voucher_count = count_if(used_voucher())
    return payments_df.groupBy("affiliate_id", "currency").agg(
        count("*").alias("payment_count"),
        voucher_count.alias("voucher_count"),
        (voucher_count / count("*")).alias("voucher_share"),
        *(sum_amount_if(name, method == name) for name in PAYMENT_METHODS),
        sum_amount_if("other", method.isNull() | ~method.isin(*PAYMENT_METHODS)),
    )
