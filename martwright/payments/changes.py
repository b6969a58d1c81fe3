"""Change data capture (CDC) for the staging table: decoding, merging and version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from martwright.functions.json_literals import (
    extract_number_literal,
    scalar_sent,
    extract_string_literal,
)
from martwright.operators.ranking import latest_rows
from martwright.operators.rows import repartition_if_small, with_computed_once
from martwright.operators.timeline import Timeline
from martwright.payments.records import (
    PARSING_TASK_BYTES,
    record_schema,
    with_money,
    with_payment,
    with_record,
)
from martwright.schemas import (
    DATE,
    INT,
    LONG,
    PAYMENT_CHANGES_SCHEMA,
    PAYMENTS_SCHEMA,
    TEXT,
    schema,
)
from martwright.sinks.merge_table import MergeTable
from martwright.sinks.partitions import PartitionedFiles
from martwright.workspace import Workspace

ROW_IMAGE_SCHEMA = record_schema(PAYMENTS_SCHEMA.names)

# op is c (insert), u (update) or d (delete), and seq orders the changes at their source.
ENVELOPE_SCHEMA = schema(
    op=TEXT, seq=TEXT, before=ROW_IMAGE_SCHEMA, after=ROW_IMAGE_SCHEMA
)

CHANGE_SCHEMA = schema(*schema(message_id=LONG, op=TEXT, seq=LONG), *PAYMENTS_SCHEMA)
# A change's location in the broker topic; null if it came from another source.
ORIGIN_SCHEMA = schema(partition_no=INT, record_date=DATE)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into typed change columns, with a rejection ``reason`` if it is invalid.

    An object or array in a string field is unparseable, and a number keeps its literal text.
    """
    envelopes = with_computed_once(
        with_record(messages, "message", "envelope", ENVELOPE_SCHEMA),
        op=extract_string_literal(col("envelope.op")),
        seq=extract_number_literal(col("envelope.seq")).try_cast(LONG),
    )
    row_images = with_computed_once(
        envelopes, image=expr("if(op = 'd', envelope.before, envelope.after)")
    )
    typed = with_payment(row_images, "image", ROW_IMAGE_SCHEMA, scalar_sent)
    reason = expr("""
        CASE WHEN envelope IS NULL THEN 'malformed'
             WHEN op IS NULL OR op NOT IN ('c', 'u', 'd') THEN 'unknown_op'
             WHEN seq IS NULL THEN 'bad_seq'
             WHEN transaction_id IS NULL THEN 'null_key'
        END
    """)
    extra_cols = {"_amount_before": col("envelope.before.amount"), "reason": reason}
    return typed.withColumns(extra_cols).drop("envelope", "image")


def with_amount_before(parsed: DataFrame) -> DataFrame:
    """Add ``amount_before`` from each parsed message's before image."""
    return with_money(parsed, "amount_before", col("_amount_before"))


def select_valid_changes(parsed: DataFrame) -> DataFrame:
    """Return one typed row per valid parsed message, including redeliveries."""
    return parsed.where("reason IS NULL").select(*CHANGE_SCHEMA.names)


def message_quarantine(spark: SparkSession, path: str) -> PartitionedFiles:
    """Return the quarantine for undecodable messages and their reasons, partitioned by batch."""
    quarantine_schema = schema(*PAYMENT_CHANGES_SCHEMA, reason=TEXT, batch_id=LONG)
    return PartitionedFiles(spark, path, "batch_id", quarantine_schema)


def decode_messages(
    messages: DataFrame,
    quarantine: PartitionedFiles,
    workspace: Workspace,
    batch_id: int,
) -> DataFrame:
    """Parse a batch once, quarantine invalid messages and return the materialized valid changes.

    Null messages are broker tombstones and are neither quarantined nor returned.
    """
    rejected_message = expr("if(reason IS NULL, NULL, message)")
    parsed = parse_messages(
        repartition_if_small(messages.dropna(subset="message"), PARSING_TASK_BYTES)
    )
    parsed = workspace.keep(parsed.withColumn("message", rejected_message))
    rejected = parsed.where("reason IS NOT NULL").withColumn("batch_id", lit(batch_id))
    quarantine.replace(rejected, [batch_id])
    return select_valid_changes(parsed)


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest seq per transaction, breaking ties by latest delivery."""
    return latest_rows(changes, ["transaction_id"], ["seq", "message_id"])


class PaymentReplica:
    """Data lake replica of the staging table, storing the latest change per transaction.

    Deletes are retained as tombstones, so a late-arriving older change cannot restore the row.
    Merges are therefore idempotent and order-independent.
    """

    _LIVE = f"SELECT {', '.join(PAYMENTS_SCHEMA.names)}, seq FROM {{table}} WHERE NOT op <=> 'd'"

    def __init__(self, spark: SparkSession, path: str):
        table_schema = schema(*CHANGE_SCHEMA, *ORIGIN_SCHEMA)
        keys = ["transaction_id"]
        self.table = MergeTable(
            spark, path, table_schema, keys, deciding_changes, view=self._LIVE
        )

    def load_snapshot(self, payments: DataFrame) -> None:
        """Load the initial snapshot. Its rows have a null seq, so any change supersedes them."""
        self.table.merge_reduced(payments.to(CHANGE_SCHEMA))

    def apply(self, changes: DataFrame) -> None:
        self.table.merge(changes)

    def read(self) -> DataFrame:
        """Return the non-deleted payments, each with the ``seq`` of its latest change."""
        return self.table.read()


def version_history(changes: DataFrame) -> DataFrame:
    """Return every inserted or updated version of each payment, with the change that ended it.

    ``changes`` is read more than once, so it should be materialized.
    """
    deduplicated = latest_rows(changes, ["transaction_id", "seq"], ["message_id"])
    is_upsert = col("op") != "d"
    versioned = Timeline(changes, ["transaction_id"], ["seq"]).annotate(
        deduplicated,
        following={"next_change": struct("seq", "op")},
        running={"version_no": is_upsert.cast(INT)},
    )
    return versioned.where(is_upsert).selectExpr(
        "transaction_id",
        "seq AS from_seq",
        "next_change.seq AS to_seq",
        "CAST(version_no AS int) AS version_no",
        "next_change.op AS ended_by",
        "amount",
        "merchant_name",
        "voucher_code",
    )
