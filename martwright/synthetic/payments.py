"""Synthetic payment records for testing the staging load. All names and addresses are fictitious."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct, to_json, when

from martwright.functions.dates import time_literal
from martwright.functions.draws import UniformSampler
from martwright.functions.rules import PAYMENT_METHODS
from martwright.payments.feed import FEED_FIELDS
from martwright.schemas import PAYMENTS_SCHEMA, TEXT

# Payment currencies, and the voucher code applied to about a third of payments.
CURRENCIES = ("USD", "GBP")
VOUCHER_CODE = "DISCOUNT10"

_SYLLABLES = (
    "al",
    "bre",
    "cor",
    "dun",
    "el",
    "fa",
    "gor",
    "hin",
    "ka",
    "lo",
    "mir",
    "no",
    "ta",
)
_WORDS = tuple(first + second for first in _SYLLABLES for second in _SYLLABLES)
_NAMES = tuple(word.capitalize() for word in _WORDS)
_CITY_SUFFIXES = ("ton", "ford", "mouth", "bury", " Falls", " Harbour")
_COMPANY_SUFFIXES = (" Ltd", " Group", " & Sons", " Market", " Trading")


def generate_payments(
    spark: SparkSession,
    num_rows: int,
    seed: int,
    start: datetime,
    rows_per_minute: int = 10,
) -> DataFrame:
    """Generate ``num_rows`` payments, with ``row_no`` starting at 1."""
    return generate_payments_from_row_numbers(
        spark.range(1, num_rows + 1).toDF("row_no"), seed, start, rows_per_minute
    )


def generate_payments_from_row_numbers(
    df: DataFrame, seed: int, start: datetime, rows_per_minute: int = 10
) -> DataFrame:
    """Generate one payment per ``row_no``, evenly spaced in time. Supports streaming input."""
    sampler = UniformSampler(seed, "row_no")
    elapsed = lit(timedelta(minutes=1)) * (col("row_no") - 1) / rows_per_minute
    columns = {
        "transaction_id": sampler.uuid("transaction"),
        "user_id": concat(
            sampler.choice("user", _WORDS), sampler.integer("user number", 1, 9999)
        ),
        "payment_ts": time_literal(start) + elapsed,
        "amount": sampler.money("amount", 10, 1000),
        "currency": sampler.choice("currency", CURRENCIES),
        "city": concat(
            sampler.choice("city", _NAMES),
            sampler.choice("city ending", _CITY_SUFFIXES),
        ),
        "country": concat(sampler.choice("country", _NAMES), lit("land")),
        "merchant_name": concat(
            sampler.choice("firm", _NAMES), sampler.choice("form", _COMPANY_SUFFIXES)
        ),
        "payment_method": sampler.choice("method", PAYMENT_METHODS),
        "ip_address": sampler.ip_address("address"),
        "voucher_code": when(sampler.chance("voucher", 1 / 3), VOUCHER_CODE).otherwise(
            ""
        ),
        "affiliate_id": sampler.uuid("affiliate"),
    }
    return df.select("row_no").withColumns(columns)


def to_json_records(payments: DataFrame) -> DataFrame:
    """Serialize generated payments as JSON feed records for the staging load."""
    formatted_df = payments.withColumn("received_at", col("payment_ts")).withColumn(
        "payment_ts", col("payment_ts").cast(TEXT)
    )
    fields = (
        col(c).alias(f) for c, f in zip(PAYMENTS_SCHEMA.names, FEED_FIELDS, strict=True)
    )
    payload = to_json(struct(*fields)).alias("payload")
    return formatted_df.select(
        col("row_no").alias("arrival_seq"), "received_at", payload
    )
