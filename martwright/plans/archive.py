"""The card transaction archive, partitioned by month and sorted for lookups by card."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from martwright.functions.dates import year_month
from martwright.schemas import MONEY_TOTAL
from martwright.sinks.catalog import CatalogTable


def archive_transactions(transactions_df: DataFrame, archive: CatalogTable) -> None:
    """Append transactions to the archive, partitioned by transaction month."""
    df = transactions_df.withColumn(
        "year_month", year_month(col("transaction_datetime"))
    )
    archive.append(
        df, partition_by=["year_month"], sort_by=["card_num", "transaction_datetime"]
    )


def summarize_by_month(archive: CatalogTable) -> DataFrame:
    """Return row and card counts, total amount and time range for each archived month."""
    by_month = archive.read().groupBy("year_month")
    return by_month.agg(
        count("*").alias("row_count"),
        count_distinct("card_num").alias("card_count"),
        F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
        F.min("transaction_datetime").alias("first_datetime"),
        F.max("transaction_datetime").alias("last_datetime"),
    )
