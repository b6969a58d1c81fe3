"""Read the landing folder, which holds one ``;``-separated extract per entity and day.

An extract is either plain text such as ``cards_2024-08-01.csv`` (a single file or a folder of part
files), or a folder of CSV part files written by this library, such as
``file=cards_2024-08-01.csv/``. Plain text has one record per line and is split across tasks; CSV
part files are small and may contain multiline values. Both formats are validated by
``extracts.lines``.
"""

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    input_file_name,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    split,
    substring_index,
    when,
)

from martwright.extracts.arrivals import filter_extract_files
from martwright.extracts.lines import validate_fields, validate_lines, to_extracts
from martwright.formats import SEMICOLON_CSV, FileFormat
from martwright.locations import Location
from martwright.operators.rows import union_all
from martwright.schemas import DATE, TEXT, schema
from martwright.sources.card_extracts import (
    FILE_NAME_PATTERN,
    LAYOUTS,
    CardExtracts,
    ExtractLayout,
)

PARTS_COLUMN = "file"
_PARTS_PREFIX = f"{PARTS_COLUMN}="

_PARTS_FORMAT = SEMICOLON_CSV.reading(
    mode="PERMISSIVE", enforceSchema=False, columnNameOfCorruptRecord="misshapen"
)
_LINES_FORMAT = FileFormat("text", {"lineSep": "\n", "recursiveFileLookup": True})


class LandingFolder:
    """Reader for the extracts in a landing folder, which is listed once at construction."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Location(spark, path)
        if not self._root.exists():
            raise FileNotFoundError(f"there is no landing folder at {path}")
        self._entries = self._root.names()

    def days(self, layout: ExtractLayout) -> set[date]:
        """Return the days for which an extract with this layout has landed."""
        parsed_names = filter(None, map(parse_extract_name, self._entries))
        return {day for entity, day in parsed_names if entity == layout.entity}

    def complete_days(self) -> set[date]:
        """Return the days for which all three extracts have landed."""
        return set.intersection(*map(self.days, LAYOUTS))

    def require(self, days: Iterable[date]) -> None:
        """Raise ``FileNotFoundError`` unless all three extracts have landed for each day."""
        complete_days = self.complete_days()
        if incomplete_day := next(
            (day for day in days if day not in complete_days), None
        ):
            missing_layouts = (
                layout for layout in LAYOUTS if incomplete_day not in self.days(layout)
            )
            names = ", ".join(
                layout.file_name(incomplete_day) for layout in missing_layouts
            )
            raise FileNotFoundError(f"not landed yet: {names}")

    def read(self, days: Iterable[date]) -> CardExtracts:
        """Read the valid rows for ``days`` whose ``load_date`` matches their file date."""
        return to_extracts(self.judged_lines(days).where("verdict = 'accepted'"))

    def judged_lines(self, days: Iterable[date]) -> DataFrame:
        """Return all records for ``days``, parsed and with the validation result in ``verdict``."""
        spark, days = self.spark, sorted(days)
        csv_dfs, text_paths = [], []
        for layout in LAYOUTS:
            names = [layout.file_name(day) for day in days]
            text_paths += self._paths(names)
            if csv_paths := self._paths(_PARTS_PREFIX + name for name in names):
                csv_dfs.append(_read_parts(spark, layout, csv_paths))
        validated_dfs = []
        if csv_dfs:
            validated_dfs.append(
                validate_fields(
                    filter_extract_files(union_all(*csv_dfs)), fraction=True
                )
            )
        if text_paths or not validated_dfs:
            lines_df = filter_extract_files(read_extract_lines(spark, *text_paths))
            validated_dfs.append(_assert_header_order(validate_lines(lines_df)))
        return union_all(*validated_dfs)

    def _paths(self, names: Iterable[str]) -> list[str]:
        return [(self._root / name).path for name in names if name in self._entries]


def parse_extract_name(name: str) -> tuple[str, date] | None:
    """Parse the entity and date from a file or folder name, or return None if it is invalid."""
    match = re.fullmatch(FILE_NAME_PATTERN, name.removeprefix(_PARTS_PREFIX))
    try:
        return match and (match[1], date.fromisoformat(match[2]))
    except ValueError:
        return None


def extract_name(path: Column) -> Column:
    """Derive the extract name from a file path, using the parent folder for part files."""
    file_name = substring_index(path, "/", -1)
    folder_name = substring_index(substring_index(path, "/", -2), "/", 1)
    name_from_folder = substring_index(folder_name, _PARTS_PREFIX, -1)
    return when(file_name.startswith("part-"), name_from_folder).otherwise(file_name)


def validate_cumulative_extracts(
    spark: SparkSession, orders_path: str, statuses_path: str, transactions_path: str
) -> DataFrame:
    """Read and validate the three cumulative extracts, which span all days (null ``file_date``).

    Each path is a plain file or a folder of part files. ``file_name`` does not depend on the path.
    """
    validated_dfs = []
    for layout, path in zip(
        LAYOUTS, (orders_path, statuses_path, transactions_path), strict=True
    ):
        metadata_columns = {
            "file_name": lit(layout.cumulative_name),
            "entity": lit(layout.entity),
            "file_date": lit(None).cast(DATE),
        }
        if Location(spark, path).is_folder():
            records_df = _read_parts(spark, layout, [path]).withColumns(
                metadata_columns
            )
            validated_dfs.append(validate_fields(records_df, fraction=True))
        else:
            lines_df = validate_lines(
                read_extract_lines(spark, path).withColumns(metadata_columns)
            )
            validated_dfs.append(_assert_header_order(lines_df))
    return union_all(*validated_dfs)


def read_extract_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively read all lines under ``paths`` as ``(line_id, file_name, line_text)``."""
    line = col("value")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return _as_lines(
        _LINES_FORMAT.read(spark, schema(value=TEXT), *paths), stripped_line
    )


def _read_parts(
    spark: SparkSession, layout: ExtractLayout, paths: list[str]
) -> DataFrame:
    """Read CSV part files as lines plus ``fields``, which distinguishes empty strings from null."""
    names = layout.header.split(";")
    records_df = _PARTS_FORMAT.read(
        spark, schema(**dict.fromkeys([*names, "misshapen"], TEXT)), *paths
    )
    fields = when(isnull("misshapen"), array(*names)).otherwise(array())
    line_text = coalesce("misshapen", array_join(array(*names), ";", ""))
    return _as_lines(records_df, line_text, fields.alias("fields"))


def _as_lines(df: DataFrame, line_text: Column, *extra_columns: Column) -> DataFrame:
    return df.select(
        monotonically_increasing_id().alias("line_id"),
        extract_name(input_file_name()).alias("file_name"),
        line_text.alias("line_text"),
        *extra_columns,
    )


def _assert_header_order(validated_df: DataFrame) -> DataFrame:
    """Fail on a header with reordered columns, which would put values in the wrong columns."""
    sorted_names = sort_array(split("line_text", ";"))
    is_header = sorted_names.isin(
        *(lit(sorted(layout.header.split(";"))) for layout in LAYOUTS)
    )
    is_reordered = is_header & ~col("line_text").isin(
        *(layout.header for layout in LAYOUTS)
    )
    header_error = raise_error(concat(lit("header does not conform in "), "file_name"))
    verdict = when((col("verdict") == "bad_value") & is_reordered, header_error)
    return validated_df.withColumn("verdict", verdict.otherwise(col("verdict")))
