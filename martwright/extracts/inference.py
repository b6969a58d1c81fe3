"""Infer each landed file's column types from its values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    isnotnull,
    min_by,
    posexplode,
    when,
    zeroifnull,
)

from martwright.functions import parsing
from martwright.operators.rows import with_computed_once
from martwright.operators.skew import salted_join
from martwright.schemas import DIGIT_STRING_COLUMNS
from martwright.workspace import materialize


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and column.

    The first line of each file is its header. Repeated headers and lines with a different field
    count are ignored. All files are processed in the same pass.
    """
    first_lines = lines.groupBy("file_name").agg(
        min_by("line_text", "line_id").alias("header")
    )
    headers = materialize(
        first_lines.withColumn("names", parsing.split_fields(col("header")))
    )

    data_lines = salted_join(lines, headers, ["file_name"]).where(
        "line_text NOT IN ('', header)"
    )
    values_df = (
        with_computed_once(data_lines, fields=parsing.split_fields(col("line_text")))
        .where("size(fields) = size(names)")
        .select("file_name", posexplode("fields").alias("offset", "value"))
        .where("value != ''")
    )
    type_checks = _build_type_checks(col("value"))
    type_aggs = (
        bool_and(check).alias(type_name) for type_name, check in type_checks.items()
    )
    stats_df = values_df.groupBy("file_name", "offset").agg(
        count("*").alias("filled"), *type_aggs
    )

    inferred_type = when(col("column_name").isin(*DIGIT_STRING_COLUMNS), "string")
    for type_name in type_checks:
        inferred_type = inferred_type.when(col(type_name), type_name)
    columns_df = headers.select(
        "file_name", posexplode("names").alias("offset", "column_name")
    )
    return columns_df.join(stats_df, ["file_name", "offset"], "left").select(
        "file_name",
        (col("offset") + 1).alias("position"),
        "column_name",
        zeroifnull("filled").alias("filled_values"),
        inferred_type.otherwise("string").alias("inferred_type"),
    )


def _build_type_checks(value: Column) -> dict[str, Column]:
    """Return a predicate for each candidate type, narrowest type first."""
    return {
        "integer": parsing.matches_pattern(value, parsing.INTEGER_PATTERN),
        "decimal": parsing.matches_pattern(value, parsing.DECIMAL_PATTERN),
        "date": isnotnull(parsing.parse_date(value)),
        "timestamp": isnotnull(parsing.parse_time(value)),
    }
