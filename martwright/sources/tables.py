"""Read Parquet source tables from a folder with one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from martwright.formats import PARQUET
from martwright.schemas import SOURCE_TABLE_SCHEMAS
from martwright.sources.card_extracts import LAYOUTS, CardExtracts


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return PARQUET.read(spark, SOURCE_TABLE_SCHEMAS[name], f"{folder}/{name}.parquet")


def read_card_tables(spark: SparkSession, folder: str) -> CardExtracts:
    """Read the order, status and transaction tables, each including a ``file_date`` column."""
    return CardExtracts(
        *(read_table(spark, folder, layout.table) for layout in LAYOUTS)
    )
