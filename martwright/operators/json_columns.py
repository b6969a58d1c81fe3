"""Parse a JSON string column once per row, accepting exactly one complete value.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is
parsed as the first element of an array whose second element is a sentinel holding the text's hash.
The sentinel appears in that position only if there is no trailing content.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from martwright.formats import UNLIMITED_JSON_SIZE_OPTIONS
from martwright.operators.rows import with_computed_once
from martwright.schemas import LONG, TEXT, schema

# With this setting, an object with duplicate keys parses to a variant that keeps the last value.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
} | UNLIMITED_JSON_SIZE_OPTIONS
# Skipping a nested value uses no stack space, unlike parsing it.
_UNLIMITED_DEPTH_JSON_OPTIONS = _STRICT_JSON_OPTIONS | {
    "maxNestingDepth": str(2**31 - 1)
}
# Member name length is the only limit of Spark's parser that is not configurable.
_OVERLONG_MEMBER_NAME = r'"[^"]{50001,}+"\s*:'


def with_json_object(
    df: DataFrame, json_col: str, output_col: str, fields: StructType
) -> DataFrame:
    """Parse a JSON object into the struct ``output_col``, which is null for any other input.

    A type mismatch nulls only the affected field.
    """
    parsed = with_computed_once(df, _json=_parse_with_sentinel(col(json_col), fields))
    value = when(_has_valid_sentinel(col("_json"), col(json_col)), get("_json", 0))
    return with_computed_once(parsed, **{output_col: value}).drop("_json")


def with_json_array(
    df: DataFrame,
    json_col: str,
    output_col: str,
    element_type: DataType,
    origin: Column,
) -> DataFrame:
    """Add ``output_col`` as an array of strings or variants, null unless the input is a JSON array.

    Elements are parsed individually, so the array may be of any size. Valid JSON that exceeds
    Spark's limits, such as a thousand levels of nesting, raises an error that includes ``origin``.
    """
    sentinel = xxhash64(json_col)
    wrapped = concat(lit("["), json_col, lit(",["), sentinel.cast(TEXT), lit("]]"))
    arrays = from_json(
        wrapped, ArrayType(ArrayType(element_type)), _STRICT_JSON_OPTIONS
    )
    sentinel_matches = get(get("_json", 1), 0).try_cast(LONG) == sentinel

    exceeds_limits = col(json_col).rlike(r"\A\s*\[") & _is_single_json_value(
        col(json_col)
    )
    exceeds_limits |= col(json_col).rlike(r"\A\s*[\[{]") & col(json_col).rlike(
        _OVERLONG_MEMBER_NAME
    )
    limit_error = raise_error(
        concat(lit("JSON beyond the limits of Spark's parser: "), origin)
    )
    value = when(sentinel_matches, get("_json", 0)).when(exceeds_limits, limit_error)
    return with_computed_once(
        with_computed_once(df, _json=arrays), **{output_col: value}
    ).drop("_json")


def is_json_object(text: Column) -> Column:
    """Return whether the text is a single JSON object of any size and depth; never null."""
    is_object = text.rlike(r"\A\s*\{") & _has_valid_sentinel(
        _parse_with_sentinel(text, schema()), text
    )
    return coalesce(is_object, lit(False))


def _is_single_json_value(text: Column) -> Column:
    """Check that the text parses both as a member value and in an array, as only one value can."""
    as_member = concat(lit('{"value":'), text, lit("}"))
    as_element = concat(lit('{"value":['), text, lit("]}"))
    return is_json_object(as_member) & is_json_object(as_element)


def _parse_with_sentinel(text: Column, fields: StructType) -> Column:
    sentinel = xxhash64(text).cast(TEXT)
    wrapped = concat(lit("["), text, lit(',{"_seal":'), sentinel, lit("}]"))
    return from_json(
        wrapped, ArrayType(schema(*fields, _seal=LONG)), _UNLIMITED_DEPTH_JSON_OPTIONS
    )


def _has_valid_sentinel(objects: Column, text: Column) -> Column:
    return get(objects, 1)["_seal"] == xxhash64(text)
