"""Build the debit-card mart, flagging ordered cards for issuance and high first spend."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, min_by, struct, when

from martwright.functions.rules import HIGH_SPEND_THRESHOLD, is_high_spend, is_issued
from martwright.operators.skew import splittable_join
from martwright.schemas import MART_SCHEMA
from martwright.sources.card_extracts import CardExtracts

CARD_DAY_KEYS = ("card_num", "load_date")
HASH_DAY_KEYS = ("card_num_md5", "load_date")
ORDER_COLUMNS = ("card_order_dt", "url", "cookie")


def build_mart(
    extracts: CardExtracts, threshold: Decimal = HIGH_SPEND_THRESHOLD
) -> DataFrame:
    """Build the mart for all load dates in the extracts in a single query plan.

    Rows are never joined across load dates, so "first" means first within a load date. A card with
    transactions gets one row per distinct status and order. The status is then mapped to a flag,
    so two statuses that both mean "not issued" produce duplicate rows.
    """
    joined = join_orders_to_cards(extracts, ["status"], threshold)
    return joined.withColumn("status_flag", is_issued()).select(*MART_SCHEMA.names)


def join_orders_to_cards(
    extracts: CardExtracts,
    status_columns: Sequence[str] = (),
    threshold: Decimal = HIGH_SPEND_THRESHOLD,
) -> DataFrame:
    """Join each load date's distinct orders to their card number and ``transaction_level``.

    All three tables are aggregated or deduplicated first, so high-volume cards and duplicate rows
    do not cause join fan-out.
    """
    spend_levels = _first_spend_levels(extracts.transactions, threshold)
    card_hashes = extracts.statuses.select(
        *CARD_DAY_KEYS, "card_num_md5", *status_columns
    ).distinct()
    orders = extracts.orders.select(*HASH_DAY_KEYS, *ORDER_COLUMNS).distinct()
    active_cards = splittable_join(card_hashes, spend_levels, CARD_DAY_KEYS)
    return (
        splittable_join(active_cards, orders, HASH_DAY_KEYS)
        .drop("card_num_md5")
        .distinct()
    )


def _first_spend_levels(transactions: DataFrame, threshold: Decimal) -> DataFrame:
    """Flag, per card and load date, whether any earliest transaction exceeds the threshold.

    Comparing two ``min`` aggregates allows hash aggregation, which is twice as fast as ranking.
    """
    timestamp = col("transaction_datetime")
    first_high_spend_time = F.min(when(col("amount") > threshold, timestamp))
    spend_level = (
        F.min(timestamp).eqNullSafe(first_high_spend_time).alias("transaction_level")
    )
    return (
        transactions.where(timestamp.isNotNull())
        .groupBy(*CARD_DAY_KEYS)
        .agg(spend_level)
    )


def first_transactions(transactions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's ``first_datetime`` and ``first_amount``, the largest amount at that time."""
    candidates = transactions.selectExpr(
        *keys, "transaction_datetime AS first_datetime", "amount AS first_amount"
    )
    return keep_first_spend(candidates.dropna(subset=[*keys, "first_datetime"]), keys)


def keep_first_spend(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the earliest ``first_datetime`` per key, breaking ties by largest ``first_amount``."""
    sort_key = struct("first_datetime", isnull("first_amount"), -col("first_amount"))
    return candidates.groupBy(*keys).agg(
        F.min("first_datetime").alias("first_datetime"),
        min_by("first_amount", sort_key).alias("first_amount"),
    )


def build_lifetime_mart(
    extracts: CardExtracts, threshold: Decimal = HIGH_SPEND_THRESHOLD
) -> DataFrame:
    """Return the first order and transaction across all load dates for each card that has both."""
    nulls_last_keys = [
        expr for name in ORDER_COLUMNS for expr in (isnull(name), col(name))
    ]
    first_orders = extracts.orders.groupBy("card_num_md5").agg(
        F.min(struct(*nulls_last_keys)).alias("first_order")
    )
    card_hashes = extracts.statuses.groupBy("card_num", "card_num_md5").agg(
        F.max(is_issued()).alias("issued")
    )
    cards = (
        splittable_join(card_hashes, first_orders, ["card_num_md5"], "left")
        .groupBy("card_num")
        .agg(
            F.min("first_order").alias("first_order"),
            F.max("issued").alias("status_flag"),
        )
        .dropna(subset="first_order")
    )
    return cards.join(
        first_transactions(extracts.transactions, ["card_num"]), "card_num"
    ).select(
        "card_num",
        *(f"first_order.{name}" for name in ORDER_COLUMNS),
        "first_datetime",
        "first_amount",
        is_high_spend(threshold=threshold).alias("transaction_level"),
        "status_flag",
    )
