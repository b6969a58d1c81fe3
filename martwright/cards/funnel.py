"""Conversion funnel from landing page orders to issued and used cards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from martwright.functions.dates import seconds_between
from martwright.functions.rules import is_issued, landing_page
from martwright.operators.percentiles import exact_percentiles
from martwright.operators.skew import splittable_join
from martwright.sources.card_extracts import CardExtracts


def compute_funnel_by_page(extracts: CardExtracts) -> DataFrame:
    """Count the cards that were ordered, given a status, issued and used, per landing page."""
    cards = extracts.statuses.groupBy("card_num_md5", "card_num").agg(
        F.max(is_issued()).alias("issued")
    )
    active = (
        extracts.transactions.select("card_num")
        .distinct()
        .withColumn("spent", lit(True))
    )
    funnel_flags = (
        splittable_join(cards, active, ["card_num"], "left")
        .groupBy("card_num_md5")
        .agg(F.max("issued").alias("issued"), expr("max(issued AND spent) AS used"))
    )
    ordered_cards = (
        _get_orders_with_page(extracts).select("page", "card_num_md5").distinct()
    )
    return (
        splittable_join(ordered_cards, funnel_flags, ["card_num_md5"], "left")
        .groupBy("page")
        .agg(
            count("*").alias("ordered_cards"),
            count("issued").alias("known_cards"),
            count_if("issued").alias("issued_cards"),
            count_if("used").alias("used_cards"),
        )
    )


def compute_activation_lags(extracts: CardExtracts) -> DataFrame:
    """Compute the exact p50 and p90 of seconds from order to first use, per landing page."""
    first_orders = (
        _get_orders_with_page(extracts)
        .groupBy("page", "card_num_md5")
        .agg(F.min("card_order_dt").alias("ordered_at"))
    )
    first_use = extracts.transactions.groupBy("card_num").agg(
        F.min("transaction_datetime").alias("used_at")
    )
    card_hashes = extracts.statuses.select("card_num", "card_num_md5").distinct()
    first_use_by_hash = (
        splittable_join(card_hashes, first_use, ["card_num"])
        .groupBy("card_num_md5")
        .agg(F.min("used_at").alias("used_at"))
    )
    lags = (
        splittable_join(first_orders, first_use_by_hash, ["card_num_md5"])
        .where("used_at >= ordered_at")
        .select("page", seconds_between(col("ordered_at"), col("used_at")).alias("lag"))
    )
    percentiles = exact_percentiles(
        lags, ["page"], "lag", {"p50_seconds": 50, "p90_seconds": 90}
    )
    return percentiles.withColumnRenamed("value_count", "card_count")


def _get_orders_with_page(extracts: CardExtracts) -> DataFrame:
    return extracts.orders.dropna(subset="card_num_md5").withColumn(
        "page", landing_page()
    )
