"""Run-log reports and data quality tests over a directory of source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.rules import ISSUED, NOT_ISSUED
from martwright.monitoring import reports
from martwright.monitoring.table_tests import ColumnRule, check_rules
from martwright.sources.tables import read_table
from martwright.workspace import Workspace

SOURCE_RULES = (
    ColumnRule("not_null", "cards", "card_num_md5"),
    ColumnRule("unique", "cards", "card_num_md5"),
    ColumnRule(
        "relationship", "cards", "card_num_md5", parent=("card_status", "card_num_md5")
    ),
    ColumnRule("accepted_values", "card_status", "status", values=(ISSUED, NOT_ISSUED)),
    ColumnRule(
        "relationship",
        "card_transactions",
        "card_num",
        parent=("card_status", "card_num"),
    ),
    ColumnRule("not_null", "payments", "transaction_id"),
    ColumnRule("unique", "payments", "transaction_id"),
    ColumnRule("accepted_values", "payments", "currency", values=("USD", "GBP")),
)


def run_log_latest_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest run per mart and load date, with the row count spread across reruns."""
    return reports.latest_runs(read_table(spark, sf_dir, "run_log"))


def run_log_missing_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the date ranges for which each mart has no runs and needs a backfill."""
    return reports.missing_days(read_table(spark, sf_dir, "run_log"))


def run_log_volume_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return load dates whose row count is anomalous relative to the mart's previous week."""
    return reports.volume_alerts(read_table(spark, sf_dir, "run_log"))


def declared_table_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the source tables, write out failing rows and return failure counts per rule."""
    failures_path = Workspace(spark).path("failures")
    return check_rules(
        spark, SOURCE_RULES, partial(read_table, spark, sf_dir), failures_path
    )
