"""Incrementally update the monitoring table as run log lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from martwright.monitoring.run_log import (
    LOG_FILE_FORMAT,
    RAW_LOG_SCHEMA,
    parse_valid_lines,
)
from martwright.monitoring.table import RUN_KEY
from martwright.schemas import LONG, RUN_LOG_SCHEMA, schema
from martwright.streaming.runs import StreamRun, file_stream
from martwright.streaming.tables import LiveTable


def run_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the valid lines appended to a run log."""
    return parse_valid_lines(
        file_stream(spark, folder, RAW_LOG_SCHEMA, LOG_FILE_FORMAT)
    )


class LiveMonitoringTable(LiveTable):
    """The latest run timestamp and number of log lines per mart, day and row count."""

    schema = schema(*RUN_LOG_SCHEMA, log_lines=LONG)
    keys = RUN_KEY

    def reduce(self, df: DataFrame) -> DataFrame:
        latest_created_at = F.max("created_at").alias("created_at")
        return df.groupBy(*self.keys).agg(
            latest_created_at, F.sum("log_lines").alias("log_lines")
        )

    def follow(self, lines_df: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.start(lines_df.withColumn("log_lines", lit(1)), self.table.merge)
