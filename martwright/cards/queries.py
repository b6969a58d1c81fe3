"""Entry points that run the card analytics jobs on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from martwright.cards import estimates, funnel, identity, spending, statuses
from martwright.sources.tables import read_card_tables, read_table
from martwright.workspace import Workspace

SETTLEMENT_CARD = "0090417700352861"

MONITORED_KEY_COLUMNS = (
    ("card_transactions", "card_num"),
    ("cards", "cookie"),
    ("payments", "user_id"),
    ("payments", "merchant_name"),
)


def card_trace(
    spark: SparkSession, sf_dir: str, card_num: str = SETTLEMENT_CARD
) -> DataFrame:
    """Return all orders, statuses and transactions for one card number."""
    return identity.trace_card(read_card_tables(spark, sf_dir), card_num)


def card_cookie_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group ordered cards by shared cookies so that orders can be counted per applicant."""
    return identity.group_cards_by_cookie(read_table(spark, sf_dir, "cards"))


def order_funnel_by_page(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the cards that were ordered, given a status, issued and used, per landing page."""
    return funnel.compute_funnel_by_page(read_card_tables(spark, sf_dir))


def activation_lag_by_page(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute percentiles of the time from order to first transaction, per landing page."""
    return funnel.compute_activation_lags(read_card_tables(spark, sf_dir))


def card_current_status_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the status files in monthly batches and return the current status table."""
    events = read_table(spark, sf_dir, "card_status")
    months = events.select(
        trunc("file_date", "month"), F.last_day("file_date")
    ).distinct()
    status_table = statuses.CurrentStatuses(
        spark, Workspace(spark).path("current_status")
    )
    for first_day, last_day in sorted(months.collect()):
        status_table.merge(events.where(col("file_date").between(first_day, last_day)))
    return status_table.read()


def card_status_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert status events into validity periods per card (SCD Type 2)."""
    return statuses.build_status_periods(read_table(spark, sf_dir, "card_status"))


def transaction_status_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each transaction to its card's point-in-time status to expose use before issuance."""
    extracts = read_card_tables(spark, sf_dir)
    return statuses.join_status_as_of(extracts.transactions, extracts.statuses)


def card_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weekly card retention, with cohorts defined by the week of first use."""
    return spending.compute_cohort_retention(
        read_table(spark, sf_dir, "card_transactions")
    )


def card_rolling_spend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily, trailing seven-day and cumulative spend per card."""
    return spending.compute_rolling_spend(
        read_table(spark, sf_dir, "card_transactions")
    )


def approx_active_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct cards per day, week and month from stored daily sketches."""
    sketches = estimates.DailyCardSketches(
        spark, Workspace(spark).path("card_sketches")
    )
    sketches.add(read_table(spark, sf_dir, "card_transactions"))
    return sketches.active_cards()


def approx_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of transaction amounts per load date."""
    return estimates.estimate_amount_quantiles(
        read_table(spark, sf_dir, "card_transactions")
    )


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find cards, cookies, users and merchants that make up at least 1% of their table's rows."""
    columns = {
        f"{table}.{column}": read_table(spark, sf_dir, table).select(column)
        for table, column in MONITORED_KEY_COLUMNS
    }
    return estimates.find_frequent_values(columns)
