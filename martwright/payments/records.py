"""Parsing of the JSON payment records used by both the feed and CDC messages."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructType

from martwright.functions.json_literals import (
    extract_number_literal,
    extract_string_literal,
    tag_scalars,
)
from martwright.functions.parsing import (
    parse_money,
    parse_time,
    expand_scientific_notation,
)
from martwright.operators.json_columns import with_json_object
from martwright.operators.rows import with_computed_once
from martwright.schemas import PAYMENTS_SCHEMA, TEXT, schema

# At this many stored bytes per task, parsing time far exceeds task startup overhead.
PARSING_TASK_BYTES = 128 << 10


def record_schema(field_names: Sequence[str]) -> StructType:
    """Build a payment's JSON schema from field names given in table column order.

    All fields are strings, so one invalid value does not affect the rest of the record.
    """
    return schema(**dict.fromkeys(field_names, TEXT))


def with_record(
    df: DataFrame, json_col: str, output_col: str, fields: StructType
) -> DataFrame:
    """Add ``output_col``, a struct of the JSON object's raw field values, or null if malformed."""
    tagged_df = with_computed_once(df, _tagged=tag_scalars(col(json_col)))
    return with_json_object(tagged_df, "_tagged", output_col, fields).drop("_tagged")


def with_payment(
    df: DataFrame,
    record_col: str,
    fields: StructType,
    to_string: Callable[[Column], Column],
) -> DataFrame:
    """Add typed payment columns from a ``with_record`` struct; unparseable values become null."""
    raw_cols = dict(
        zip(
            PAYMENTS_SCHEMA.names,
            (col(record_col)[name] for name in fields.names),
            strict=True,
        )
    )
    columns = {name: to_string(raw_col) for name, raw_col in raw_cols.items()} | {
        "payment_ts": parse_time(
            extract_string_literal(raw_cols["payment_ts"]), fraction=True
        ),
        "amount": raw_cols["amount"],
    }
    return with_money(with_computed_once(df, **columns), "amount", col("amount"))


def with_money(df: DataFrame, output_col: str, raw_col: Column) -> DataFrame:
    """Parse a JSON number or plain decimal string as an amount, rounding from full precision.

    Each step references its input many times, so intermediate results are columns rather than
    nested expressions.
    """
    literals_df = with_computed_once(
        df,
        _string=extract_string_literal(raw_col),
        _number=extract_number_literal(raw_col),
    )
    normalized_df = with_computed_once(
        literals_df,
        _plain=coalesce("_string", expand_scientific_notation(col("_number"))),
    )
    parsed_df = with_computed_once(
        normalized_df, **{output_col: parse_money(col("_plain"))}
    )
    return parsed_df.drop("_string", "_number", "_plain")
