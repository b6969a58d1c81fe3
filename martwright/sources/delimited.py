"""Read delimited files without a declared schema, for data exploration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampType

from martwright.schemas import DIGIT_STRING_COLUMNS, TEXT, TIMESTAMP_NTZ, schema


def read_delimited(
    spark: SparkSession, path: str, separator: str = ";", infer_types: bool = False
) -> DataFrame:
    """Read a delimited file with a header, as all strings or with inferred column types.

    Schema inference reads the file twice and keeps card numbers as strings.
    """
    options = {"sep": separator, "header": True, "escape": '"'}
    if not infer_types:
        return spark.read.csv(path, **options)
    inferred_schema = spark.read.csv(path, inferSchema=True, **options).schema
    types = {
        c.name: TIMESTAMP_NTZ if c.dataType == TimestampType() else c.dataType
        for c in inferred_schema
    }
    string_overrides = {name: TEXT for name in DIGIT_STRING_COLUMNS if name in types}
    return spark.read.csv(path, schema(**(types | string_overrides)), **options)
