"""Base class for tables updated incrementally by a stream."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.sinks.merge_table import MergeTable


class LiveTable(ABC):
    """A persistent table into which each micro-batch is merged exactly once.

    The table is the stream's only state. There is no watermark, so late data is never dropped.
    """

    schema: StructType
    keys: tuple[str, ...]
    view = "SELECT * FROM {table}"

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeTable(
            spark, path, self.schema, self.keys, self.reduce, view=self.view
        )

    @abstractmethod
    def reduce(self, df: DataFrame) -> DataFrame:
        """Aggregate existing and incoming rows by ``keys`` to produce the rows to store."""

    def read(self) -> DataFrame:
        return self.table.read()
