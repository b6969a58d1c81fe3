"""Extract ingestion and quality reports over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from martwright.extracts import ingest, lines, quality, sharing
from martwright.extracts.arrivals import build_arrival_calendar
from martwright.extracts.inference import infer_column_types
from martwright.extracts.quarantine import get_line_quarantine
from martwright.mart.lake import MartLake
from martwright.sources.tables import read_card_tables, read_table
from martwright.workspace import Workspace


def landing_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which of the three files have arrived for each day since the first order file."""
    return build_arrival_calendar(read_table(spark, sf_dir, "extract_lines"))


def extract_validation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report line counts by validation verdict for each landed extract."""
    return lines.build_validation_report(read_table(spark, sf_dir, "extract_lines"))


def extract_type_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each landed file's column types from its values to detect schema drift."""
    return infer_column_types(read_table(spark, sf_dir, "extract_lines"))


def extracts_typed_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the landed lines into typed lake tables and return their union."""
    workspace = Workspace(spark)
    target = ingest.TypedExtracts(spark, workspace.path("extracts"))
    quarantine = get_line_quarantine(spark, workspace.path("quarantine"))
    ingest.ingest_lines(read_table(spark, sf_dir, "extract_lines"), target, quarantine)
    records = lines.to_records(target.read())
    return records.select("line_id", "entity", "file_date", *lines.RECORD_SCHEMA.names)


def raw_extracts_to_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the lake mart directly from raw extract lines, some of which may be invalid."""
    workspace = Workspace(spark)
    lake = MartLake(spark, workspace.path("lake"))
    ingest.load_mart_from_lines(read_table(spark, sf_dir, "extract_lines"), lake)
    return lake.read()


def late_rows_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows per extract file that the daily run drops due to a load date mismatch."""
    return read_card_tables(spark, sf_dir).report(quality.late_rows)


def repeated_rows_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize duplicate rows per extract and load date."""
    return read_card_tables(spark, sf_dir).report(quality.repeated_rows)


def events_after_load_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return statuses and transactions timestamped after the start of their load date."""
    return quality.find_future_dated_events(read_card_tables(spark, sf_dir))


def card_hash_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate stored card hashes against their card numbers."""
    return quality.audit_hashes(read_table(spark, sf_dir, "card_status"))


def extract_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile nulls, distinct counts and lengths in the card extracts and the staging table."""
    table_names = ("cards", "card_status", "card_transactions", "payments")
    return quality.profile_columns(
        {name: read_table(spark, sf_dir, name) for name in table_names}
    )


def pseudonymize_card_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the transactions with card numbers replaced by hashes."""
    workspace = Workspace(spark)
    transactions = read_table(spark, sf_dir, "card_transactions")
    sharing.pseudonymize(
        transactions, workspace.path("published"), workspace.path("bridge")
    )
    return spark.read.parquet(workspace.path("published"))


def linked_extract_sample(
    spark: SparkSession, sf_dir: str, share: float = 0.1, seed: int = 1
) -> DataFrame:
    """Write a referentially consistent sample of the extracts and return its row counts per card."""
    sample_path = Workspace(spark).path("sample")
    sample = sharing.sample_cards(read_card_tables(spark, sf_dir), share, seed)
    sharing.write_card_tables(sample, sample_path)
    return sharing.count_rows_per_card(read_card_tables(spark, sample_path))
