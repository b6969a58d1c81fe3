"""Generate synthetic data with row counts matching the source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.extracts.lines import RECORD_SCHEMA, to_records
from martwright.sources.landing import LandingFolder
from martwright.sources.tables import read_table
from martwright.synthetic.cards import land_card_extracts
from martwright.synthetic.payments import generate_payments
from martwright.workspace import Workspace


def generate_card_test_extracts(
    spark: SparkSession, sf_dir: str, seed: int = 1
) -> DataFrame:
    """Write synthetic extracts matching the source's daily order counts, then read them back."""
    rows_per_day = dict(
        read_table(spark, sf_dir, "cards").groupBy("file_date").count().collect()
    )
    landing_dir = Workspace(spark).path("landing")
    land_card_extracts(spark, rows_per_day, seed, landing_dir)
    records = to_records(LandingFolder(spark, landing_dir).read(rows_per_day))
    return records.select(
        "entity", "load_date", *(n for n in RECORD_SCHEMA.names if n != "load_date")
    )


def generate_payment_test_records(
    spark: SparkSession,
    sf_dir: str,
    seed: int = 1,
    start: datetime = datetime(2024, 8, 1),
) -> DataFrame:
    """Generate synthetic payments matching the staging table's row count."""
    return generate_payments(
        spark, read_table(spark, sf_dir, "payments").count(), seed, start
    )
