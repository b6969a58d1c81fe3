"""Read change data capture (CDC) messages from a message broker."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.dates import to_utc_ntz
from martwright.schemas import BINARY, INT, LONG, TEXT, TIMESTAMP_NTZ, schema

# Columns read from each record. Spark's broker sources provide them, and file sources must too.
SOURCE_RECORD_SCHEMA = schema(
    topic=TEXT, partition=INT, offset=LONG, timestamp=TIMESTAMP_NTZ, value=BINARY
)
BROKER_RECORD_SCHEMA = schema(
    topic=TEXT, partition_no=INT, offset=LONG, timestamp=TIMESTAMP_NTZ, value=BINARY
)
RECORD_KEY = ("topic", "partition_no", "offset")

_FILE_FORMATS = ("parquet", "orc", "json")


def read_topic_stream(
    spark: SparkSession, source_format: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream records from a source such as ``kafka``, or from files under the ``path`` option."""
    reader = spark.readStream.format(source_format).options(**options)
    if source_format in _FILE_FORMATS:
        reader = reader.schema(SOURCE_RECORD_SCHEMA)
    return normalize_broker_records(reader.load())


def normalize_broker_records(df: DataFrame) -> DataFrame:
    """Convert batch or streaming records to ``BROKER_RECORD_SCHEMA`` with UTC timestamps."""
    if df.schema["timestamp"].dataType != TIMESTAMP_NTZ:
        df = df.withColumn("timestamp", to_utc_ntz(col("timestamp")))
    return df.select(*SOURCE_RECORD_SCHEMA.names).toDF(*BROKER_RECORD_SCHEMA.names)


def with_messages(df: DataFrame) -> DataFrame:
    """Add ``message_id`` (the offset) and ``message`` (the value as a string).

    All messages for a key go to the same partition, so the offset determines their order.
    """
    return df.selectExpr(
        "*", "offset AS message_id", "CAST(value AS string) AS message"
    )
