"""Data lake storage for the mart: CSV files with headers under ``partition_date=yyyy-MM-dd/``."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.extracts.quarantine import get_line_quarantine
from martwright.formats import COMMA_CSV, FileFormat
from martwright.functions.dates import is_in_dates
from martwright.schemas import DATE, MART_SCHEMA, schema
from martwright.sinks.partitions import PartitionedFiles


class MartLake:
    """The mart's daily partitions, with a ``quarantine`` for rejected malformed lines."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: FileFormat = COMMA_CSV
    ):
        storage_schema = schema(*MART_SCHEMA, partition_date=DATE)
        self._files = PartitionedFiles(
            spark, path, "partition_date", storage_schema, file_format
        )
        self.quarantine = get_line_quarantine(spark, f"{path}/_quarantine")

    def days(self) -> set[date]:
        """Return the dates that have a partition directory, including empty partitions."""
        return set(map(date.fromisoformat, self._files.values()))

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        return self._files.read(days).drop("partition_date")

    def replace_days(self, mart: DataFrame, days: Collection[date]) -> None:
        """Overwrite only the partitions for ``days``, emptying any with no rows in ``mart``."""
        filtered = mart.where(is_in_dates(days))
        self._files.replace(
            filtered.withColumn("partition_date", col("load_date")), days
        )

    def replace_range(self, mart: DataFrame, start_date: date, end_date: date) -> None:
        """Overwrite partitions like ``replace_days``, for an inclusive date range of any length."""
        if end_date < start_date:
            raise ValueError(
                f"the range ends on {end_date}, before it starts on {start_date}"
            )
        filtered = mart.where(col("load_date").between(start_date, end_date))
        existing_days = [day for day in self.days() if start_date <= day <= end_date]
        self._files.replace(
            filtered.withColumn("partition_date", col("load_date")), existing_days
        )

    def append(self, mart: DataFrame) -> None:
        """Append files to the partitions. Not idempotent: rerunning a day duplicates its rows."""
        self._files.append(mart.withColumn("partition_date", col("load_date")))
