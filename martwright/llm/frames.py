"""DataFrame utilities shared by the corpus operators."""

import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    forall,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    transform,
    translate,
)

from martwright.llm.arrays import iter_text_blocks
from martwright.shipping import ship_package

# Words are delimited by spaces and the five ASCII control characters from tab to carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to Python workers and cap the Arrow batch size unless already configured.

    Spark's default limit suits short rows, but documents expand severalfold inside a task.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)


def collect_bounded_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows from across all partitions. Each task sends only its sample."""
    fraction = min(max_rows / max(df.count(), 1), 1.0)
    return df.sample(fraction, seed=0).toArrow().slice(0, max_rows)


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_text(col_name: str) -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(column(col_name)), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split text into words. Null text produces an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and all its elements are finite. Never returns null."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into columns, evaluating it once per row and replacing same-named columns."""
    return explode_structs(df, array(struct))


def explode_structs(df: DataFrame, structs: Column) -> DataFrame:
    """Explode an array into one row per struct, whose fields replace same-named columns."""
    field_names = {name.lower() for name in df.select(inline(structs)).columns}
    passthrough_cols = [
        column(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*passthrough_cols, inline(structs))


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, block_bytes: int = 1 << 20
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to whole texts, about ``block_bytes`` at a time."""

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        blocks = list(iter_text_blocks(texts, block_bytes)) or [slice(0, 0)]
        return pa.concat_arrays([func(texts[block]) for block in blocks])

    return arrow_udf(apply_in_blocks, return_type)
