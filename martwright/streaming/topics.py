"""Consume a CDC topic from a message broker, accounting for every offset."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.rows import union_all
from martwright.payments.changes import ORIGIN_SCHEMA, PaymentReplica, parse_messages
from martwright.schemas import DATE, TEXT, schema
from martwright.sinks.partitions import PartitionedFiles
from martwright.sources.broker import BROKER_RECORD_SCHEMA, RECORD_KEY, with_messages
from martwright.streaming.runs import StreamRun
from martwright.workspace import Workspace, run_concurrently


class ChangeTopic:
    """Routes a CDC topic's records to archive, quarantine and replica tables.

    The archive stores every raw record, the quarantine stores records that are not valid change
    messages, and the replica holds the current state of each payment. All writes are idempotent,
    so redelivered records and replayed batches do not create duplicates.
    """

    def __init__(
        self, spark: SparkSession, archive: str, quarantine: str, replica: str
    ):
        archive_schema = schema(*BROKER_RECORD_SCHEMA, record_date=DATE)
        quarantine_schema = schema(*archive_schema, reason=TEXT)
        self.archive = PartitionedFiles(spark, archive, "record_date", archive_schema)
        self.quarantine = PartitionedFiles(
            spark, quarantine, "record_date", quarantine_schema
        )
        self.replica = PaymentReplica(spark, replica)

    def follow(self, records: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.start(records, lambda batch_df, _: self.apply(batch_df))

    def apply(self, records: DataFrame) -> None:
        spark = records.sparkSession
        deduped_df = records.dropDuplicates(RECORD_KEY).withColumn(
            "record_date", to_date("timestamp")
        )
        with Workspace(spark) as scratch:
            parsed_df = scratch.keep(
                parse_messages(with_messages(deduped_df)).drop("message")
            )
            rejected_df = parsed_df.where("reason IS NOT NULL AND value IS NOT NULL")
            run_concurrently(
                spark,
                partial(_append_new_records, parsed_df, self.archive),
                partial(_append_new_records, rejected_df, self.quarantine),
                partial(self.replica.apply, parsed_df.where("reason IS NULL")),
            )

    def account(self) -> DataFrame:
        """Return reconciliation counts and the last stored offset per topic partition and date."""
        live_df = self.replica.table.read_stored().where("op != 'd'")
        combined_df = union_all(
            self.archive.read().selectExpr(
                *ORIGIN_SCHEMA.names, "offset", "value IS NULL AS tombstone"
            ),
            self.quarantine.read().select(*ORIGIN_SCHEMA.names, "reason"),
            live_df.select(*ORIGIN_SCHEMA.names, "transaction_id"),
        )
        return combined_df.groupBy(*ORIGIN_SCHEMA.names).agg(
            count("offset").alias("record_count"),
            count_if("tombstone").alias("tombstones"),
            count("reason").alias("quarantined"),
            count("transaction_id").alias("live_rows"),
            F.max("offset").alias("last_offset"),
        )


def _append_new_records(records: DataFrame, table: PartitionedFiles) -> None:
    """Append the records that are not already in the table.

    A redelivered record keeps its original timestamp, so the duplicate check only scans the
    batch's date partitions, starting from its lowest offset.
    """
    min_offsets = (
        records.groupBy("record_date").agg(F.min("offset").alias("first")).collect()
    )
    if min_offsets:
        offset_filter = col("offset") >= min(row.first for row in min_offsets)
        existing_df = table.read(row.record_date for row in min_offsets).where(
            offset_filter
        )
        join_conditions = [
            records[name].eqNullSafe(existing_df[name]) for name in RECORD_KEY
        ]
        table.append(records.join(existing_df, join_conditions, "left_anti"))
