"""Load the payment feed into the staging table, deduplicated by transaction id."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from martwright.functions.json_literals import text_sent
from martwright.operators.rows import repartition_if_small, union_all
from martwright.operators.skew import salted_join
from martwright.payments.records import (
    PARSING_TASK_BYTES,
    record_schema,
    with_payment,
    with_record,
)
from martwright.payments.staging import STAGING_SCHEMA, StagingTable
from martwright.schemas import LONG, PAYMENT_FEED_SCHEMA, TEXT, schema
from martwright.sinks.partitions import PartitionedFiles
from martwright.workspace import Workspace, run_concurrently

# Feed field names, in the same order as the corresponding staging table columns.
FEED_FIELDS = (
    "transactionId",
    "userId",
    "timestamp",
    "amount",
    "currency",
    "city",
    "country",
    "merchantName",
    "paymentMethod",
    "ipAddress",
    "voucherCode",
    "affiliateId",
)
FEED_RECORD_SCHEMA = record_schema(FEED_FIELDS)
MAX_FIELD_LENGTH = 255


def feed_quarantine(spark: SparkSession, path: str) -> PartitionedFiles:
    """Return the quarantine for rejected raw payloads and their reasons, partitioned by batch."""
    quarantine_schema = schema(
        *PAYMENT_FEED_SCHEMA, transaction_id=TEXT, reason=TEXT, batch_id=LONG
    )
    return PartitionedFiles(spark, path, "batch_id", quarantine_schema)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add typed payment columns to each record, with its first validation error in ``fault``."""
    parsed = with_record(feed, "payload", "record", FEED_RECORD_SCHEMA)
    typed = with_payment(parsed, "record", FEED_RECORD_SCHEMA, text_sent)
    max_length = greatest(
        *(length(text_sent(col("record")[name])) for name in FEED_FIELDS)
    )
    validation_error = (
        when(isnull("record"), "malformed")
        .when(isnull("transaction_id"), "null_key")
        .when(max_length > MAX_FIELD_LENGTH, "too_long")
        .when(isnull("payment_ts") & isnotnull("record.timestamp"), "bad_timestamp")
        .when(isnull("amount") & isnotnull("record.amount"), "bad_amount")
    )
    return typed.withColumn("fault", validation_error).drop("record")


def with_rejection_reason(records: DataFrame, staged: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each parsed record, or null if it is accepted.

    Valid records are deduplicated by transaction id, keeping the earliest. A record already
    inserted by an interrupted run is still accepted, and is flagged as ``inserted``.
    """
    staged_keys = staged.to(STAGING_SCHEMA).selectExpr(
        "transaction_id", "struct(arrival_seq) AS staged"
    )
    valid = records.where("fault IS NULL")
    first_arrivals = valid.groupBy("transaction_id").agg(
        F.min("arrival_seq").alias("first_seq")
    )
    dedup_lookup = first_arrivals.join(staged_keys, "transaction_id", "left")
    reason = expr("""
        CASE WHEN fault IS NOT NULL THEN fault
             WHEN staged IS NOT NULL AND NOT staged.arrival_seq <=> first_seq THEN 'already_staged'
             WHEN arrival_seq > first_seq THEN 'repeated_key'
        END
    """)
    return salted_join(records, dedup_lookup, ["transaction_id"], "left").select(
        *records.columns, reason.alias("reason"), isnotnull("staged").alias("inserted")
    )


def load_feed(
    feed: DataFrame, staging: StagingTable, quarantine: PartitionedFiles, batch_id: int
) -> None:
    """Insert the batch's new, valid records and quarantine the rest with a rejection reason.

    The load is idempotent: rerunning a completed or interrupted batch inserts only the missing
    records and writes the same rejections.
    """
    with Workspace(feed.sparkSession) as workspace:
        records = workspace.keep(
            parse_feed(repartition_if_small(feed, PARSING_TASK_BYTES))
        )
        keys = records.select("arrival_seq", "transaction_id", "fault")
        screened = with_rejection_reason(keys, staging.read_keys(keys))
        # Materialize before the staging table changes, so both writers see the same exclusions.
        excluded = screened.where("reason IS NOT NULL OR inserted").select(
            "arrival_seq", "reason"
        )
        excluded = workspace.keep(excluded)
        excluded_records = records.join(excluded, "arrival_seq")
        run_concurrently(
            feed.sparkSession,
            partial(quarantine_refused, excluded_records, quarantine, batch_id),
            partial(staging.append, records.join(excluded, "arrival_seq", "left_anti")),
        )


def quarantine_refused(
    screened: DataFrame, quarantine: PartitionedFiles, batch_id: int
) -> None:
    rejected = screened.where("reason IS NOT NULL").withColumn(
        "batch_id", lit(batch_id)
    )
    quarantine.replace(rejected, [batch_id])


def find_amount_conflicts(feed: DataFrame, staged: DataFrame) -> DataFrame:
    """Return transactions with conflicting amounts across their staged row and valid feed records.

    Null counts as a distinct amount.
    """
    versions = union_all(
        staged.select("transaction_id", "amount"),
        parse_feed(feed)
        .where("fault IS NULL")
        .select("transaction_id", "amount", "arrival_seq"),
    )
    amount_stats = versions.groupBy("transaction_id").agg(
        count("*").alias("versions"),
        # The staged row has a null arrival_seq here, and nulls sort first in a struct.
        F.min(struct("arrival_seq", "amount"))["amount"].alias("kept_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        count("amount").alias("priced"),
    )
    return amount_stats.where(
        "min_amount < max_amount OR priced NOT IN (0, versions)"
    ).drop("priced")
