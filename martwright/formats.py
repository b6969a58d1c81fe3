"""File formats with matching read and write options."""

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from martwright.schemas import TEXT, TIMESTAMP_NTZ

# Multiline CSV is not splittable: one task reads each file, so cap the file size.
MAX_ROWS_PER_CSV_FILE = 2_000_000

# By default, Spark's JSON parser rejects very long strings and numbers.
UNLIMITED_JSON_SIZE_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen"), str(2**31 - 1)
)

# Null is written as an empty field and an empty string as "". Spark reads both as null unless
# nullValue is set to something else. This sentinel uses Unicode noncharacters and is never written.
_NULL_SENTINEL = "\ufdd0null\ufdd1"


@dataclass(frozen=True)
class FileFormat:
    name: str
    read_options: dict = field(default_factory=dict)
    write_options: dict = field(default_factory=dict)

    def reading(self, **options) -> "FileFormat":
        """Return a copy with the given read options overridden; None restores Spark's default."""
        merged = (self.read_options | options).items()
        return replace(
            self, read_options={name: v for name, v in merged if v is not None}
        )

    def read(self, spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
        """Read the paths with the given schema, or return an empty DataFrame if there are none."""
        if not paths:
            return (
                spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        reader = (
            spark.read.format(self.name).schema(schema).options(**self.read_options)
        )
        return reader.load(list(paths))

    def sql(self, schema: StructType, path_glob: str | None) -> str:
        """Build a query over the Parquet or JSON directories matching a glob; None yields no rows.

        The query lists the directories on every run, so sessions never need to refresh it.
        """
        row_type = f"STRUCT<{schema.toNullable().toDDL()}>"
        if path_glob is None:
            return f"SELECT inline(CAST(array() AS ARRAY<{row_type}>))"
        quoted_path = "`" + path_glob.replace("`", "``") + "`"
        if self.name == "parquet":
            return f"SELECT {', '.join(schema.names)} FROM parquet.{quoted_path}"
        options = ", ".join(
            f"'{name}', '{value}'" for name, value in self.read_options.items()
        )
        row_expr = f"from_json(value, '{row_type}', map({options}))"
        return f"SELECT inline(array({row_expr})) FROM text.{quoted_path}"

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for this format. Text formats omit fractional seconds that are zero."""
        if self.name != "parquet":
            ts_columns = [
                column.name for column in df.schema if column.dataType == TIMESTAMP_NTZ
            ]
            df = df.withColumns({name: df[name].cast(TEXT) for name in ts_columns})
        return df.write.format(self.name).options(**self.write_options)


def lossless_csv(separator: str, header: bool = True) -> FileFormat:
    """Build a CSV format that round-trips whitespace, quotes, newlines, empty strings and nulls."""
    # By default, the reader auto-detects the line separator and drops a NUL next to a quote.
    quoting = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
    dialect = {"sep": separator, "header": header, "lineSep": "\n"} | quoting
    read_options = {"multiLine": True, "nullValue": _NULL_SENTINEL, "mode": "FAILFAST"}
    write_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": MAX_ROWS_PER_CSV_FILE,
    }
    return FileFormat("csv", dialect | read_options, dialect | write_options)


PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat("json", {"mode": "FAILFAST"} | UNLIMITED_JSON_SIZE_OPTIONS)
COMMA_CSV = lossless_csv(",")
SEMICOLON_CSV = lossless_csv(";")
HEADERLESS_CSV = lossless_csv(",", header=False)
