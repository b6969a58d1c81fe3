"""Parse and validate the raw lines of landed extracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    when,
)

from martwright.extracts.arrivals import filter_extract_files
from martwright.functions.parsing import parse_as, split_fields
from martwright.operators.rows import union_all, with_computed_once
from martwright.schemas import DATE, MONEY, TEXT, TIMESTAMP_NTZ, schema
from martwright.sources.card_extracts import LAYOUTS, CardExtracts, ExtractLayout

# Unified schema for all three extracts; each extract's only timestamp column maps to event_time.
RECORD_SCHEMA = schema(
    card_num=TEXT,
    card_num_md5=TEXT,
    status=TEXT,
    event_time=TIMESTAMP_NTZ,
    amount=MONEY,
    url=TEXT,
    cookie=TEXT,
    load_date=DATE,
)

INVALID_VERDICTS = ("bad_shape", "bad_value")
VALID_VERDICTS = ("other_day", "accepted")
VERDICTS = ("skipped", *INVALID_VERDICTS, *VALID_VERDICTS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line using its file's layout and add a ``verdict``, in one pass without a shuffle.

    Empty and header lines are ``skipped``. A wrong field count is ``bad_shape``, and an unparseable
    timestamp, date or amount is ``bad_value``. A valid line is ``accepted`` if its load date equals
    the file date and ``other_day`` otherwise. Lines from files with unrecognized names are dropped.
    """
    return validate_lines(filter_extract_files(lines))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Like ``parse_lines``, for lines that already have ``entity`` and ``file_date`` columns."""
    fields = transform(
        split_fields(col("line_text")), lambda text: when(text != "", text)
    )
    return validate_fields(with_computed_once(lines, fields=fields))


def validate_fields(df: DataFrame, fraction: bool = False) -> DataFrame:
    """Parse and validate ``fields``. Timestamps allow fractional seconds only with ``fraction``."""
    raw_values = {name: _get_field_text(name) for name in RECORD_SCHEMA.names}
    parsed_values = {
        c.name: parse_as(raw_values[c.name], c.dataType, fraction)
        for c in RECORD_SCHEMA
    }

    non_string_columns = [
        column.name for column in RECORD_SCHEMA if column.dataType != TEXT
    ]
    parse_failures = [
        isnotnull(raw_values[name]) & isnull(name) for name in non_string_columns
    ]
    header = _case_by_entity({layout.entity: layout.header for layout in LAYOUTS})
    field_count = _case_by_entity(
        {layout.entity: len(layout.schema) for layout in LAYOUTS}
    )
    verdict = (
        when(col("line_text").isin("", header), "skipped")
        .when(size("fields") != field_count, "bad_shape")
        .when(greatest(*parse_failures), "bad_value")
        .when(col("load_date") == col("file_date"), "accepted")
        .otherwise("other_day")
    )
    return (
        with_computed_once(df, **parsed_values)
        .withColumn("verdict", verdict)
        .drop("fields")
    )


def build_validation_report(lines: DataFrame) -> DataFrame:
    """Count lines by validation verdict for each extract file."""
    counts = (
        expr(f"count_if(verdict = '{name}') AS {name}_lines") for name in VERDICTS
    )
    return parse_lines(lines).groupBy("file_name").agg(*counts)


def to_extracts(records: DataFrame, *extra_columns: str) -> CardExtracts:
    """Split unified records by ``entity`` into the three tables, keeping ``extra_columns``."""
    return CardExtracts(
        *(
            records.where(col("entity") == layout.entity)
            .withColumnRenamed("event_time", layout.time_column)
            .select(*layout.schema.names, *extra_columns)
            for layout in LAYOUTS
        )
    )


def to_records(extracts: CardExtracts) -> DataFrame:
    """Union the three tables, adding an ``entity`` column to identify each row's source."""
    return union_all(
        *(
            df.withColumnRenamed(layout.time_column, "event_time").withColumn(
                "entity", lit(layout.entity)
            )
            for layout, df in extracts.with_layouts()
        )
    )


def _get_field_text(name: str) -> Column:
    """Return the raw string for a record column, or null if it is not in the line's layout."""
    positions = {
        layout.entity: names.index(name)
        for layout in LAYOUTS
        if name in (names := _get_record_column_names(layout))
    }
    return get("fields", _case_by_entity(positions))


def _get_record_column_names(layout: ExtractLayout) -> list[str]:
    return [
        "event_time" if name == layout.time_column else name
        for name in layout.schema.names
    ]


def _case_by_entity(values: dict[str, str | int]) -> Column:
    branches = " ".join(
        f"WHEN {entity!r} THEN {value!r}" for entity, value in values.items()
    )
    return expr(f"CASE entity {branches} END")
