"""Strict string parsers that return null unless the input exactly matches the expected format.

Spark's built-in casts are more lenient: they trim whitespace and accept partial dates, and its CSV
reader parses ``12,50`` as 1250.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    greatest,
    least,
    length,
    lit,
    lower,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType

from martwright.schemas import DATE, MONEY, TEXT, TIMESTAMP_NTZ

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
FRACTION_PATTERN = r"(?:\.[0-9]+)?"
INTEGER_PATTERN = r"-?[0-9]{1,18}"
DECIMAL_PATTERN = r"-?[0-9]+" + FRACTION_PATTERN

_SCIENTIFIC_PATTERN = r"(-?)([0-9]+)\.?([0-9]*)[eE](.+)"
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return when(matches_pattern(text, DATE_PATTERN), text.try_cast(DATE))


def parse_time(text: Column, fraction: bool = False) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp; ``fraction`` allows fractional seconds."""
    pattern = TIMESTAMP_PATTERN + FRACTION_PATTERN if fraction else TIMESTAMP_PATTERN
    return when(matches_pattern(text, pattern), text.try_cast(TIMESTAMP_NTZ))


def number_to_money(number: Column) -> Column:
    """Convert a numeric string to money, rounding half-even to cents; null on overflow."""
    # Digits past the 19th decimal place only break rounding ties, so collapse them to one digit.
    shortened = regexp_replace(number, r"(?<=\.[0-9]{19})0*+[1-9][0-9]*+\z", "1")
    unrounded = (
        when(length(number) > 21, shortened)
        .otherwise(number)
        .try_cast("decimal(38,20)")
    )
    return bround(unrounded, 2).try_cast(MONEY)


def expand_scientific_notation(number: Column) -> Column:
    """Rewrite a numeric string as a plain decimal by shifting the point, preserving every digit."""
    sign, int_part, fraction, exponent = (
        regexp_extract(number, _SCIENTIFIC_PATTERN, group) for group in range(1, 5)
    )
    # Clamp the exponent: beyond this, any value rounds to zero cents or overflows the money type.
    max_shift = length(number) + 20
    shift = greatest(least(exponent.cast("double"), max_shift), -max_shift).cast("int")
    zero = lit("0")
    digits = concat(repeat(zero, -shift), int_part, fraction, repeat(zero, shift + 1))
    point_position = length(int_part) + greatest(shift, lit(0)) + 1
    expanded = concat(sign, overlay(digits, lit("."), point_position, 0))
    return when(lower(number).contains("e"), expanded).otherwise(number)


def parse_money(text: Column) -> Column:
    """Parse a plain decimal as money: optional minus sign, digits and optional fractional part."""
    return when(matches_pattern(text, DECIMAL_PATTERN), number_to_money(text))


def parse_as(text: Column, data_type: DataType, fraction: bool = False) -> Column:
    """Parse a string as the given column type."""
    if data_type == TIMESTAMP_NTZ:
        return parse_time(text, fraction)
    return (
        text
        if data_type == TEXT
        else {DATE: parse_date, MONEY: parse_money}[data_type](text)
    )


def split_fields(line: Column) -> Column:
    """Split a ``;``-delimited line into fields and unquote them, preserving whitespace."""

    def unquote(text: Column) -> Column:
        inner = substring(text, 2, length(text) - 2)
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(matches_pattern(text, _QUOTED_FIELD_PATTERN), unescaped).otherwise(
            text
        )

    fields = regexp_extract_all(
        concat(line, lit(";")), lit(f"({_QUOTED_FIELD_PATTERN}|[^;]*+);")
    )
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ";")
    )
