"""Streaming jobs for landed card files, transactions, orders and statuses."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import BinaryType, TimestampType
from pyspark.sql.streaming import StreamingQuery

from martwright.extracts.arrivals import filter_extract_files
from martwright.formats import FileFormat
from martwright.functions.dates import create_dates_df
from martwright.functions.rules import HIGH_SPEND_THRESHOLD, is_issued
from martwright.mart.build import keep_first_spend
from martwright.mart.lake import MartLake
from martwright.monitoring.table import refresh_monitoring_table
from martwright.operators.timeline import as_of_join
from martwright.plans import mart_loads
from martwright.schemas import LONG, MONEY, TEXT, TIMESTAMP_NTZ, schema
from martwright.sinks.catalog import CatalogTable
from martwright.sinks.merge_table import MergeTable
from martwright.sources.landing import LandingFolder, extract_name
from martwright.streaming.runs import StreamRun, file_stream
from martwright.streaming.tables import LiveTable
from martwright.workspace import Workspace

_BINARY_FILE_SCHEMA = schema(
    path=TEXT, modificationTime=TimestampType(), length=LONG, content=BinaryType()
)


def build_arriving_days(
    spark: SparkSession, landing_path: str, lake: MartLake, run: StreamRun
) -> StreamingQuery:
    """Watch the landing folder and build each day in the lake once all three extracts land."""
    return _watch_landing_folder(
        spark, landing_path, run, partial(mart_loads.build_days, lake=lake)
    )


def load_arriving_days(
    spark: SparkSession,
    landing_path: str,
    targets: mart_loads.MartTargets,
    monitoring_table: CatalogTable,
    run: StreamRun,
) -> StreamingQuery:
    """Load each newly complete day into the lake, run log, warehouse and monitoring table.

    Every step is idempotent (it overwrites or skips earlier work), giving exactly-once results.
    """

    def load_days(landing: LandingFolder, days: set[date]) -> None:
        mart_loads.build_days(landing, days, targets.lake)
        mart_loads.log_once_and_publish(days, create_dates_df(spark, days), targets)
        refresh_monitoring_table(targets.run_log, monitoring_table)

    return _watch_landing_folder(spark, landing_path, run, load_days)


def _watch_landing_folder(
    spark: SparkSession,
    landing_path: str,
    run: StreamRun,
    load_days: Callable[[LandingFolder, set[date]], None],
) -> StreamingQuery:
    """Stream file names only, and fully load each complete day referenced in a micro-batch."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        date_rows = (
            filter_extract_files(batch_df.distinct())
            .select("file_date")
            .distinct()
            .collect()
        )
        landing = LandingFolder(spark, landing_path)
        if days := landing.complete_days() & {row.file_date for row in date_rows}:
            load_days(landing, days)

    files_df = file_stream(
        spark, landing_path, _BINARY_FILE_SCHEMA, FileFormat("binaryFile")
    )
    return run.start(
        files_df.select(extract_name(col("path")).alias("file_name")), process_batch
    )


class FirstTransactions(LiveTable):
    """The earliest transaction per card, updated whenever an earlier one arrives late."""

    schema = schema(card_num=TEXT, first_datetime=TIMESTAMP_NTZ, first_amount=MONEY)
    keys = ("card_num",)
    view = f"""
        SELECT *, coalesce(first_amount > {HIGH_SPEND_THRESHOLD}, false) AS transaction_level
        FROM {{table}}
    """

    def reduce(self, df: DataFrame) -> DataFrame:
        return keep_first_spend(df, ["card_num"])

    def follow(self, transactions_df: DataFrame, run: StreamRun) -> StreamingQuery:
        valid_df = transactions_df.dropna(subset=["card_num", "transaction_datetime"])
        candidates_df = valid_df.select("card_num", "transaction_datetime", "amount")
        return run.start(candidates_df.toDF(*self.schema.names), self.table.merge)


class OrderIssues(LiveTable):
    """Each order with its card's first issuance time within ``max_issue_delay``, if any.

    A stream-stream outer join requires watermarks, which drop late rows and delay unmatched orders.
    Instead, events from both streams are stored and the cards in each micro-batch are rejoined.
    """

    schema = schema(
        card_num_md5=TEXT, card_order_dt=TIMESTAMP_NTZ, issued_at=TIMESTAMP_NTZ
    )
    keys = ("card_num_md5", "card_order_dt")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_issue_delay: timedelta = timedelta(days=30),
    ):
        super().__init__(spark, f"{path}/matches")
        # Each event is either an order or an issuance, so only one of its timestamps is set.
        self._events = MergeTable(
            spark, f"{path}/events", self.schema, ["card_num_md5"], DataFrame.distinct
        )
        self._patience = max_issue_delay

    def reduce(self, df: DataFrame) -> DataFrame:
        grouped_orders = df.groupBy("card_num_md5", "card_order_dt")
        return grouped_orders.agg(F.min("issued_at").alias("issued_at"))

    def follow(
        self, orders_df: DataFrame, statuses_df: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        order_events_df = orders_df.select("card_num_md5", "card_order_dt").dropna()
        issue_events_df = statuses_df.where(is_issued()).selectExpr(
            "card_num_md5", "status_datetime issued_at"
        )
        return run.start(
            order_events_df.unionByName(
                issue_events_df.dropna(), allowMissingColumns=True
            ),
            self.apply,
        )

    def apply(self, events_df: DataFrame, batch_id: int) -> None:
        with Workspace(events_df.sparkSession) as workspace:
            events_df = workspace.keep(events_df.distinct())
            self._events.merge(events_df, batch_id)
            history_df = workspace.keep(self._events.read_keys(events_df))
            matched_df = as_of_join(
                history_df.drop("issued_at").dropna(),
                history_df.drop("card_order_dt"),
                keys=["card_num_md5"],
                row_time="card_order_dt",
                event_time="issued_at",
                forward=True,
            )
            is_within_max_delay = col("issued_at") - col("card_order_dt") <= lit(
                self._patience
            )
            updates_df = matched_df.withColumn(
                "issued_at", when(is_within_max_delay, col("issued_at"))
            )
            self.table.merge(updates_df, batch_id)
