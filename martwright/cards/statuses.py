"""Card status history. Timestamp ties resolve to the lexicographically greatest status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.functions.rules import is_issued
from martwright.operators.ranking import latest_rows
from martwright.operators.timeline import Timeline, as_of_join
from martwright.schemas import CARD_TRANSACTIONS_SCHEMA, TEXT, TIMESTAMP_NTZ, schema
from martwright.sinks.merge_table import MergeTable

STATUS_EVENT_SCHEMA = schema(card_num=TEXT, status=TEXT, status_datetime=TIMESTAMP_NTZ)


class CurrentStatuses:
    """Latest status per card by event time, so late-arriving data never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeTable(
            spark, path, STATUS_EVENT_SCHEMA, ["card_num"], self._latest
        )

    def merge(self, statuses: DataFrame) -> None:
        self.table.merge(_drop_incomplete_events(statuses))

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _latest(events: DataFrame) -> DataFrame:
        return latest_rows(events, ["card_num"], ["status_datetime", "status"])


def build_status_periods(statuses: DataFrame) -> DataFrame:
    """Build SCD Type 2 status periods per card; ``valid_to`` is exclusive, or null if current."""
    events = _drop_incomplete_events(statuses)
    timeline = Timeline(events, ["card_num"], ["status_datetime"])
    deduped = events.groupBy("card_num", "status_datetime").agg(
        F.max("status").alias("status")
    )
    with_previous = timeline.annotate(deduped, previous={"before": col("status")})
    status_changes = with_previous.where("NOT status <=> before")
    periods = timeline.annotate(
        status_changes, following={"valid_to": col("status_datetime")}
    )
    return periods.selectExpr(
        "card_num", "status_datetime AS valid_from", "valid_to", "status"
    )


def join_status_as_of(transactions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Join each transaction to its card's status as of the transaction time."""
    joined = as_of_join(
        transactions.select(*CARD_TRANSACTIONS_SCHEMA.names),
        _drop_incomplete_events(statuses),
        keys=["card_num"],
        row_time="transaction_datetime",
        event_time="status_datetime",
    )
    return joined.withColumn("status_flag", is_issued())


def _drop_incomplete_events(statuses: DataFrame) -> DataFrame:
    return statuses.select(*STATUS_EVENT_SCHEMA.names).dropna()
