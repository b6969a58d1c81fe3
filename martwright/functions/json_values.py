"""Type-checked accessors for Spark variants, since a plain cast would coerce other JSON types."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    map_from_arrays,
    schema_of_variant,
    substring,
    when,
)

from martwright.schemas import BOOLEAN, LONG, TEXT

# Maps the first three letters of a variant's Spark SQL type to its JSON type.
_JSON_TYPES = {
    "VOI": "null",
    "BOO": "boolean",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "STR": "string",
    "ARR": "array",
    "OBJ": "object",
}


def json_type(value: Column) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object."""
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    return type_map[substring(schema_of_variant(value), 1, 3)]


def text_value(value: Column) -> Column:
    """Return a JSON string, or null for any other value."""
    return when(schema_of_variant(value) == "STRING", value.try_cast(TEXT))


def integer_value(value: Column) -> Column:
    """Return a JSON integer that fits in 64 bits, or null for any other value."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(LONG))


def number_value(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other value."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def boolean_value(value: Column) -> Column:
    """Return a JSON boolean, or null for any other value."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast(BOOLEAN))
