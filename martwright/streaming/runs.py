"""Helpers for streaming file sources and running micro-batch queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martwright.formats import PARQUET, FileFormat

EVERY_MINUTE = "1 minute"

# By default, a file source ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    If ``every`` is set (e.g. to ``EVERY_MINUTE``), the query runs until stopped. Otherwise it
    processes the input available at startup and then terminates.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its ID. A restart may replay the last batch."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint).start()


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: FileFormat = PARQUET,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame over the files in ``folder`` and its subdirectories."""
    options = file_format.read_options | {
        "recursiveFileLookup": True,
        "maxFileAge": _MAX_FILE_AGE,
    }
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    return (
        spark.readStream.format(file_format.name)
        .schema(schema)
        .options(**options)
        .load(folder)
    )
