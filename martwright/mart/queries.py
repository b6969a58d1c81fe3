"""Queries that build and check the mart from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from martwright.mart import checks
from martwright.mart.build import build_lifetime_mart, build_mart
from martwright.mart.dashboard import mart_totals
from martwright.sources.tables import read_card_tables, read_table


def debit_card_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the mart for all load dates, including late-arriving rows, without writing it."""
    return build_mart(read_card_tables(spark, sf_dir))


def card_lifetime_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the mart with one row per card, joining across load dates."""
    return build_lifetime_mart(read_card_tables(spark, sf_dir))


def mart_dashboard_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mart's daily, monthly and grand totals."""
    return mart_totals(debit_card_mart(spark, sf_dir))


def key_uniqueness_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether card numbers remain unique per load date after the joins."""
    return checks.key_uniqueness(read_card_tables(spark, sf_dir))


def first_transaction_ties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 cards with the most transactions tied for earliest on each load date."""
    return checks.most_tied_cards(read_table(spark, sf_dir, "card_transactions"))


def unmatched_card_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return card orders with no first transaction amount on their load date."""
    return checks.orders_without_amount(read_card_tables(spark, sf_dir))


def transactions_with_first_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each transaction with its card's earliest timestamp for that load date."""
    return checks.mark_first_transactions(
        read_table(spark, sf_dir, "card_transactions")
    )


def mart_drop_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report why cards with transactions were included in or dropped from the mart, by load date."""
    return checks.drop_reasons(read_card_tables(spark, sf_dir))


def mart_restatement_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the published mart rows that would change if late-arriving rows were included."""
    extracts = read_card_tables(spark, sf_dir)
    return checks.diff_mart_versions(
        build_mart(extracts.on_time()), build_mart(extracts)
    )
