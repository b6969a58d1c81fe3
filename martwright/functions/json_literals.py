"""Lossless extraction of JSON object members.

Parsing a member as a string discards its JSON type and converts numbers through a double. To avoid
this, scalar members are first rewritten as type-tagged strings: ``"abc"`` becomes ``"#abc"`` and
``1.10`` becomes ``"1.10#"``. Valid JSON stays valid and malformed JSON stays malformed. The
extraction functions expect a member parsed as a string from the tagged JSON.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    substr,
    substring_index,
    when,
)

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SCALAR_PREFIX_PATTERN = (
    rf'(?:"{_STRING_CONTENT_PATTERN}"|[^":]++|:(?!\s*+["0-9-]))*+:\s*+'
)
_NEXT_SCALAR_PATTERN = rf'\G({_SCALAR_PREFIX_PATTERN})(?:"({_STRING_CONTENT_PATTERN})"|({_NUMBER_PATTERN}))'


def tag_scalars(json_text: Column) -> Column:
    return regexp_replace(json_text, _NEXT_SCALAR_PATTERN, '$1"$3#$2"')


def extract_string_literal(member: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(member.startswith("#"), substr(member, lit(2)))


def extract_number_literal(member: Column) -> Column:
    """Return the original text of a JSON number, or null for any other type."""
    return when(
        member.endswith("#") & ~member.startswith("#"), substring_index(member, "#", 1)
    )


def scalar_sent(member: Column) -> Column:
    """Return the original text of a string, number or boolean, or null for an object or array."""
    return when(~member.startswith("{") & ~member.startswith("["), text_sent(member))


def text_sent(member: Column) -> Column:
    """Return the value of a string, or the JSON text of any other non-null value."""
    return coalesce(
        extract_string_literal(member), extract_number_literal(member), member
    )
