"""Land the latest valid JSON response for each URL in the data lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from martwright.formats import JSON_LINES
from martwright.operators.json_columns import is_json_object, with_json_array
from martwright.operators.ranking import latest_rows
from martwright.operators.rows import with_computed_once
from martwright.schemas import LONG, TEXT, TIMESTAMP_NTZ, schema
from martwright.sinks.merge_table import MergeTable
from martwright.workspace import materialize

FETCH_ORDER = ("fetched_at", "response_id")

LANDED_DOCUMENT_SCHEMA = schema(
    url=TEXT,
    response_id=LONG,
    fetched_at=TIMESTAMP_NTZ,
    document=TEXT,
    record_count=LONG,
)


def latest_per_url(responses: DataFrame) -> DataFrame:
    return latest_rows(responses, ["url"], FETCH_ORDER)


def get_landed_documents_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the JSON Lines table that stores the latest document for each URL verbatim."""
    return MergeTable(
        spark,
        path,
        LANDED_DOCUMENT_SCHEMA,
        ["url"],
        latest_per_url,
        file_format=JSON_LINES,
    )


def land_responses(responses: DataFrame, target: MergeTable) -> DataFrame:
    """Upsert each URL's latest valid response and return its stored document and failure count.

    A response is valid if it has status 200 and its body is a single JSON array or object. If a
    URL has no valid responses, its existing document is left unchanged.
    """
    masked = responses.withColumn("body", expr("if(http_status = 200, body, NULL)"))
    parsed = with_json_array(masked, "body", "records", TEXT, origin=col("url"))
    is_valid = isnotnull("records") | is_json_object(col("body"))
    record_count = array_size("records").cast(LONG).alias("record_count")
    candidate = struct(*FETCH_ORDER, col("body").alias("document"), record_count)
    per_url = materialize(
        with_computed_once(parsed, candidate=when(is_valid, candidate))
        .groupBy("url")
        .agg(
            F.max("candidate").alias("newest"),
            count_if(isnull("candidate")).alias("failed_responses"),
        )
    )
    target.merge(per_url.dropna(subset="newest").select("url", "newest.*"))
    failure_counts = per_url.select("url", "failed_responses")
    return failure_counts.join(target.read(), "url", "left").select(
        *LANDED_DOCUMENT_SCHEMA.names, "failed_responses"
    )
