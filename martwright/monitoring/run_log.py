"""The append-only run log: one headerless CSV record per mart, load date and run."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    input_file_name,
    isnotnull,
    lit,
    zeroifnull,
)

from martwright.formats import HEADERLESS_CSV
from martwright.functions.dates import time_literal
from martwright.functions.parsing import parse_date, parse_time
from martwright.locations import Location
from martwright.schemas import RUN_LOG_SCHEMA, TEXT, schema

# Read all fields as strings. Lines with the wrong field count go to the corrupt record column.
RAW_LOG_SCHEMA = schema(**dict.fromkeys([*RUN_LOG_SCHEMA.names, "torn_line"], TEXT))
LOG_FILE_FORMAT = HEADERLESS_CSV.reading(
    mode="PERMISSIVE", columnNameOfCorruptRecord="torn_line"
)


class RunLog:
    """A directory of log files. Each append adds a file and leaves existing files unchanged."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)

    def read(self) -> DataFrame:
        """Read valid records, skipping malformed lines such as those left by a crashed writer."""
        return parse_valid_lines(self._as_text())

    def torn_lines(self) -> DataFrame:
        """Return the malformed lines that ``read`` skips, as ``(file, line_text)``."""
        line_text = coalesce("torn_line", concat_ws(",", *RUN_LOG_SCHEMA.names)).alias(
            "line_text"
        )
        malformed = self._as_text().where(_is_malformed())
        return malformed.select(input_file_name().alias("file"), line_text)

    def size(self) -> int:
        return self._folder.size() if self._folder.exists() else 0

    def append(self, records: DataFrame) -> None:
        writer = HEADERLESS_CSV.writer(records.select(*RUN_LOG_SCHEMA.names))
        writer.mode("append").save(self._folder.path)

    def append_new(self, records: DataFrame) -> None:
        """Append only records whose (mart, load date, row count) key is not already logged."""
        existing_keys = (
            self.read().select("datamart_name", "load_date", "total_rows").distinct()
        )
        self.append(records.join(existing_keys, existing_keys.columns, "left_anti"))

    def _as_text(self) -> DataFrame:
        paths = [self._folder.path] if self._folder.exists() else []
        return LOG_FILE_FORMAT.read(self._folder.spark, RAW_LOG_SCHEMA, *paths)


def parse_valid_lines(raw_log: DataFrame) -> DataFrame:
    """Parse ``RAW_LOG_SCHEMA`` rows into typed records, dropping malformed rows."""
    return (
        raw_log.where(~_is_malformed()).withColumns(_typed_fields()).drop("torn_line")
    )


def log_lines(
    mart_name: str,
    mart: DataFrame,
    load_dates: DataFrame,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build a record per load date with its row count (0 if empty). Run time defaults to now."""
    run_time = run_time or datetime.now(UTC).replace(tzinfo=None)
    return load_dates.join(
        mart.groupBy("load_date").count(), "load_date", "left"
    ).select(
        lit(mart_name).alias("datamart_name"),
        "load_date",
        zeroifnull("count").alias("total_rows"),
        time_literal(run_time).alias("created_at"),
    )


def _typed_fields() -> dict[str, Column]:
    return {
        "datamart_name": col("datamart_name"),
        "load_date": parse_date(col("load_date")),
        "total_rows": col("total_rows").try_cast("long"),
        "created_at": parse_time(col("created_at"), fraction=True),
    }


def _is_malformed() -> Column:
    parse_failures = (
        isnotnull(name) & field.isNull() for name, field in _typed_fields().items()
    )
    return greatest(isnotnull("torn_line"), *parse_failures)
