"""Loads over a source table directory. Each writes to a new workspace and returns the result."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.functions.dates import create_date_range_df
from martwright.mart.build import build_mart
from martwright.mart.lake import MartLake
from martwright.monitoring.run_log import RunLog, log_lines
from martwright.operators.rows import union_all
from martwright.plans.archive import archive_transactions, summarize_by_month
from martwright.plans.raw_layer import load_raw_layer
from martwright.schemas import TIMESTAMP_NTZ
from martwright.sinks.catalog import CatalogTable
from martwright.sources.tables import read_card_tables, read_table
from martwright.workspace import Workspace, run_concurrently


def raw_name_series_load(
    spark: SparkSession, sf_dir: str, time_of_day: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Load and return the raw layer's name series, with one run per card file date."""
    work = Workspace(spark)
    dates_df = read_table(spark, sf_dir, "cards").select("file_date").distinct()
    runs_df = dates_df.select(
        (col("file_date").cast(TIMESTAMP_NTZ) + lit(time_of_day)).alias("clock")
    )
    series_table = CatalogTable.in_workspace(work, "raw", "name_series")
    load_raw_layer(runs_df, series_table, work.path("people"))
    return series_table.read().drop("year_month")


def transactions_monthly_table(
    spark: SparkSession, sf_dir: str, second_load_start: date = date(2024, 8, 1)
) -> DataFrame:
    """Archive transactions in two successive loads and return the monthly summary."""
    transactions_df = read_table(spark, sf_dir, "card_transactions")
    archive = CatalogTable.in_workspace(Workspace(spark), "raw", "card_transactions")
    in_first_load = col("file_date") < second_load_start
    archive_transactions(transactions_df.where(in_first_load), archive)
    archive_transactions(transactions_df.where(~in_first_load), archive)
    return summarize_by_month(archive)


@contextmanager
def _temporary_relation(rows: DataFrame, work: Workspace) -> Iterator[str]:
    """Register ``rows`` as a temp view for a model to read, yield its name and drop it on exit."""
    view_name = f"source_{work.run_id}"
    rows.createTempView(view_name)
    try:
        yield view_name
    finally:
        work.spark.catalog.dropTempView(view_name)
