"""Streaming jobs for the payment feed, staged payments and payment CDC messages."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import hour_start
from martwright.operators.sessions import event_spans, merge_spans
from martwright.payments import changes
from martwright.payments.feed import load_feed
from martwright.payments.staging import StagingTable
from martwright.schemas import LONG, MONEY, MONEY_TOTAL, TEXT, TIMESTAMP_NTZ, schema
from martwright.sinks.merge_table import MergeTable
from martwright.sinks.partitions import PartitionedFiles
from martwright.streaming.runs import StreamRun
from martwright.streaming.tables import LiveTable
from martwright.workspace import Workspace


def ingest_feed(
    feed: DataFrame, staging: StagingTable, quarantine: PartitionedFiles, run: StreamRun
) -> StreamingQuery:
    """Stream the feed into staging, deduplicating by transaction ID across all batches.

    IDs are checked against the staging table itself. Streaming state would either have to expire
    old IDs or grow into a second copy of the table.
    """
    return run.start(
        feed,
        lambda batch_df, batch_id: load_feed(batch_df, staging, quarantine, batch_id),
    )


def replicate_changes(
    messages: DataFrame,
    replica: changes.PaymentReplica,
    quarantine: PartitionedFiles,
    run: StreamRun,
) -> StreamingQuery:
    """Apply CDC messages to the replica, tolerating duplicates and out-of-order delivery."""
    return _start_change_stream(
        messages, quarantine, run, lambda batch_df, _: replica.apply(batch_df)
    )


class HourlyTotals(LiveTable):
    """Payment count, total amount and maximum amount per hour and currency."""

    schema = schema(
        hour_start=TIMESTAMP_NTZ,
        currency=TEXT,
        payment_count=LONG,
        total_amount=MONEY_TOTAL,
        max_amount=MONEY,
    )
    keys = ("hour_start", "currency")

    def reduce(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            F.sum("payment_count").alias("payment_count"),
            F.sum("total_amount").alias("total_amount"),
            F.max("max_amount").alias("max_amount"),
        )

    def follow(self, payments: DataFrame, run: StreamRun) -> StreamingQuery:
        timestamped_df = payments.dropna(subset="payment_ts")
        hour = hour_start(col("payment_ts"))
        increments_df = timestamped_df.select(
            hour, "currency", lit(1), "amount", "amount"
        )
        return run.start(increments_df.toDF(*self.schema.names), self.table.merge)


class PaymentSessions(LiveTable):
    """Per-user sessions in which consecutive payments are at most ``gap`` apart.

    A session window would need a watermark and drop late payments. Instead, stored sessions are
    merged with the new payments' intervals, so a late payment can still bridge two sessions.
    """

    schema = schema(
        user_id=TEXT,
        session_start=TIMESTAMP_NTZ,
        session_end=TIMESTAMP_NTZ,
        event_count=LONG,
    )
    keys = ("user_id",)
    view = "SELECT user_id, session_start, session_end, event_count AS payment_count FROM {table}"

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, path)
        self._gap = gap

    def reduce(self, df: DataFrame) -> DataFrame:
        return merge_spans(df, ["user_id"], self._gap)

    def follow(self, payments: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.start(payments.select("user_id", "payment_ts"), self.apply)

    def apply(self, payments: DataFrame, batch_id: int) -> None:
        self.table.merge(
            event_spans(payments, ["user_id"], "payment_ts", self._gap), batch_id
        )


class MerchantTotals(LiveTable):
    """Count and total amount of non-deleted payments per merchant and currency, updated via CDC.

    A message's ``before`` image is unreliable, so the latest change per transaction ID is also
    stored. Each batch retracts the previous contributions of its IDs and adds their current ones.
    """

    schema = schema(
        merchant_name=TEXT, currency=TEXT, payment_count=LONG, total_amount=MONEY_TOTAL
    )
    keys = ("merchant_name", "currency")
    _TRACKED = (
        "transaction_id",
        "seq",
        "message_id",
        "op",
        "merchant_name",
        "currency",
        "amount",
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, f"{path}/totals")
        state_schema = schema(*(changes.CHANGE_SCHEMA[name] for name in self._TRACKED))
        self._payments = MergeTable(
            spark,
            f"{path}/payments",
            state_schema,
            ["transaction_id"],
            changes.deciding_changes,
        )
        self.quarantine = changes.message_quarantine(spark, f"{path}/quarantine")

    def reduce(self, df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in ("payment_count", "total_amount")
        )
        totals_df = df.groupBy(*self.keys).agg(*sum_exprs)
        return totals_df.where("payment_count != 0 OR total_amount != 0")

    def follow(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        return _start_change_stream(messages, self.quarantine, run, self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(batch_df.sparkSession) as scratch:
            incoming_df = scratch.keep(
                changes.deciding_changes(batch_df.select(*self._TRACKED))
            )
            before_df = self._payments.read_keys(incoming_df)
            after_df = changes.deciding_changes(before_df.unionByName(incoming_df))
            # Merge the totals first, since that merge records the batch ID. If the job stops between
            # the two merges, the replay skips the totals and completes the payments merge.
            self.table.merge(
                _signed_deltas(after_df, 1).unionByName(_signed_deltas(before_df, -1)),
                batch_id,
            )
            self._payments.merge(incoming_df)


def _start_change_stream(
    messages: DataFrame,
    quarantine: PartitionedFiles,
    run: StreamRun,
    apply_changes: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Decode each micro-batch, quarantine invalid messages and pass the rest to ``apply_changes``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(batch_df.sparkSession) as scratch:
            apply_changes(
                changes.decode_messages(batch_df, quarantine, scratch, batch_id),
                batch_id,
            )

    return run.start(messages, process_batch)


def _signed_deltas(payments: DataFrame, sign: int) -> DataFrame:
    return payments.where("op != 'd'").selectExpr(
        "merchant_name",
        "currency",
        f"{sign} AS payment_count",
        f"{sign} * zeroifnull(amount) AS total_amount",
    )
