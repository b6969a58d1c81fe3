"""Command-line interface: ``python -m martwright COMMAND --option value``.

Each command is a function below, and its parameters are the command's options.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright import schemas
from martwright.api.documents import land_responses, get_landed_documents_table
from martwright.cards.statuses import CurrentStatuses
from martwright.extracts import ingest
from martwright.extracts.lines import build_validation_report
from martwright.extracts.quarantine import get_line_quarantine
from martwright.functions.dates import days_between, time_literal
from martwright.mart.checks import drift_by_day
from martwright.mart.lake import MartLake
from martwright.monitoring.run_log import RunLog
from martwright.monitoring.table import refresh_monitoring_table
from martwright.monitoring.table_tests import ColumnRule, check_rules
from martwright.payments.changes import PaymentReplica, message_quarantine
from martwright.payments.copies import extract_to_lake, read_lake_copy
from martwright.payments.feed import feed_quarantine
from martwright.payments.staging import DEFAULT_BUCKETS, StagingTable
from martwright.plans import mart_loads, sql_models
from martwright.plans.raw_layer import load_raw_layer
from martwright.session import build_session, settings
from martwright.sinks import compaction
from martwright.sinks.catalog import CatalogTable
from martwright.sinks.database import deliver_days
from martwright.sinks.partitions import PartitionedFiles
from martwright.sources.broker import read_topic_stream
from martwright.sources.database import Database
from martwright.sources.landing import (
    LandingFolder,
    validate_cumulative_extracts,
    read_extract_lines,
)
from martwright.sources.web import fetch_urls
from martwright.streaming import cards as card_streams
from martwright.streaming import payments as payment_streams
from martwright.streaming.monitoring import LiveMonitoringTable, run_log_stream
from martwright.streaming.runs import EVERY_MINUTE, StreamRun, file_stream
from martwright.streaming.topics import ChangeTopic
from martwright.synthetic.cards import land_card_extracts
from martwright.synthetic.payments import (
    to_json_records,
    generate_payments_from_row_numbers,
)

COMMANDS: dict[str, Callable[..., None]] = {}

_QUERY_PACKAGES = (
    "api cards extracts learning mart monitoring payments plans synthetic".split()
)

# Maps each live table to its class and source stream reader (run log or Parquet files).
_LIVE_TABLES = {
    "monitoring": (LiveMonitoringTable, run_log_stream),
    "hourly-totals": (
        payment_streams.HourlyTotals,
        partial(file_stream, schema=schemas.PAYMENTS_SCHEMA),
    ),
    "sessions": (
        payment_streams.PaymentSessions,
        partial(file_stream, schema=schemas.PAYMENTS_SCHEMA),
    ),
    "merchant-totals": (
        payment_streams.MerchantTotals,
        partial(file_stream, schema=schemas.PAYMENT_CHANGES_SCHEMA),
    ),
    "first-transactions": (
        card_streams.FirstTransactions,
        partial(file_stream, schema=schemas.CARD_TRANSACTIONS_SCHEMA),
    ),
}

_UPSERTED_TABLES = {
    name: table_type for name, (table_type, _) in _LIVE_TABLES.items()
} | {
    "replica": PaymentReplica,
    "order-issues": card_streams.OrderIssues,
    "current-statuses": CurrentStatuses,
}

_OPTION_TYPES = {date: date.fromisoformat, int: int, str: str}
_OPTION_HELP = {
    "landing": "folder of the dated extracts",
    "lake": "folder of the mart's daily partitions",
    "run_log": "folder of the run log",
    "warehouse": "the mart's catalog table, as database.table",
    "table": "catalog table, as database.table",
    "quarantine": "folder for refused input",
    "checkpoint": "folder for the stream's progress",
    "snapshot": "on the first run, the extracted payments as they were before all changes",
    "keep_running": "look for input every minute instead of ending when it is done",
    "jdbc_properties": "JSON file of connection properties, such as user and password",
    "variables": "JSON array with one object of variables per run",
    "monitoring": "the monitoring table, as database.table",
    "source_options": "JSON object of the source's options, such as its path or its topic",
    "partition_by": "comma-separated columns; year or year_month for an incremental model",
    "sort_by": "comma-separated columns that each file is sorted by",
    "rules": "JSON file with a list of tests: kind, table, column, and values or parent",
    "data": "folder with one NAME.parquet per source table",
    "output": "new Parquet folder for the result; without it the first rows are shown",
}


def command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def daily_load(
    spark, run_date: date, landing: str, lake: str, run_log: str, warehouse: str
):
    """Load one day's three extract files into the lake and warehouse, and log the run."""
    targets = _build_mart_targets(spark, lake, run_log, warehouse)
    _print_published(
        mart_loads.load_day(run_date, LandingFolder(spark, landing), targets)
    )


@command
def catch_up(spark, landing: str, lake: str, run_log: str, warehouse: str):
    """Load every day missing from the warehouse, starting from the first landed order file."""
    targets = _build_mart_targets(spark, lake, run_log, warehouse)
    _print_published(mart_loads.catch_up(LandingFolder(spark, landing), targets))


@command
def backfill(
    spark,
    first: date,
    last: date,
    orders: str,
    statuses: str,
    transactions: str,
    lake: str,
):
    """Backfill a date range in the lake from three cumulative extracts."""
    validated_lines = validate_cumulative_extracts(
        spark, orders, statuses, transactions
    )
    mart_loads.backfill(validated_lines, first, last, MartLake(spark, lake))


@command
def rebuild(spark, first: date, last: date, landing: str, lake: str):
    """Rebuild a date range in the lake from its daily extracts, all of which must have landed."""
    days = days_between(first, last)
    mart_loads.build_days(LandingFolder(spark, landing), days, MartLake(spark, lake))


@command
def publish(spark, lake: str, warehouse: str):
    """Publish the daily lake partitions that are missing from the warehouse."""
    table = mart_loads.mart_warehouse(CatalogTable.named(spark, warehouse))
    _print_published(mart_loads.publish_days(MartLake(spark, lake), table))


@command
def check_drift(spark, lake: str, warehouse: str, output: str = ""):
    """Compare lake rows with published warehouse rows for each load date."""
    published_df = mart_loads.mart_warehouse(
        CatalogTable.named(spark, warehouse)
    ).read()
    _write_or_show(
        drift_by_day(MartLake(spark, lake).read(), published_df).orderBy("load_date"),
        output,
    )


@command
def watch_landing(
    spark,
    landing: str,
    lake: str,
    run_log: str,
    warehouse: str,
    monitoring: str,
    checkpoint: str,
    keep_running: bool = False,
):
    """Update the lake, run log, warehouse and monitoring table once a day's three files land."""
    targets = _build_mart_targets(spark, lake, run_log, warehouse)
    table = CatalogTable.named(spark, monitoring)
    run = _create_stream_run(checkpoint, keep_running)
    card_streams.load_arriving_days(
        spark, landing, targets, table, run
    ).awaitTermination()


@command
def deliver(
    spark,
    first: date,
    last: date,
    lake: str,
    url: str,
    jdbc_table: str,
    jdbc_properties: str = "",
    connections: int = 4,
):
    """Sync a date range of lake partitions, including empty ones, to a serving database table."""
    source = MartLake(spark, lake)
    database = _create_database(spark, url, jdbc_properties)
    days = [day for day in source.days() if first <= day <= last]
    row_count = deliver_days(source.read(days), database, jdbc_table, days, connections)
    print(f"delivered {row_count} rows")


@command
def refresh_monitoring(spark, run_log: str, table: str):
    """Rebuild the monitoring table from the run log, and count malformed log lines."""
    log = RunLog(spark, run_log)
    refresh_monitoring_table(log, CatalogTable.named(spark, table))
    print(f"torn log lines left out: {log.torn_lines().count()}")


@command
def check_tables(spark, rules: str, failures: str, output: str = ""):
    """Run data quality rules against catalog tables and store the failing rows."""
    column_rules = [
        ColumnRule(**rule) for rule in json.loads(Path(rules).read_text("utf-8"))
    ]
    _write_or_show(check_rules(spark, column_rules, spark.table, failures), output)


@command
def compact(
    spark,
    folder: str,
    partition_column: str,
    sort_by: str,
    rows_per_file: int = 2_000_000,
):
    """Compact the small files of a partitioned Parquet folder into larger, sorted files."""
    table = PartitionedFiles(
        spark, folder, partition_column, _infer_schema(spark, folder)
    )
    print(
        f"rewrote {len(compaction.compact(table, _split_names(sort_by), rows_per_file))} partitions"
    )


@command
def validate_extracts(spark, landing: str, output: str = ""):
    """Report line counts by validation verdict for each landed extract."""
    _write_or_show(
        build_validation_report(read_extract_lines(spark, landing)).orderBy(
            "file_name"
        ),
        output,
    )


@command
def ingest_extracts(spark, landing: str, target: str, quarantine: str):
    """Ingest the landed extracts into typed tables and quarantine invalid lines."""
    lines = read_extract_lines(spark, landing)
    quarantine_table = get_line_quarantine(spark, quarantine)
    ingest.ingest_lines(lines, ingest.TypedExtracts(spark, target), quarantine_table)


@command
def load_payments(
    spark,
    feed: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    buckets: int = DEFAULT_BUCKETS,
    keep_running: bool = False,
):
    """Load the new Parquet files of a payment feed into the staging table."""
    records = file_stream(spark, feed, schemas.PAYMENT_FEED_SCHEMA)
    run = _create_stream_run(checkpoint, keep_running)
    staging = StagingTable(CatalogTable.named(spark, table), buckets)
    quarantine_table = feed_quarantine(spark, quarantine)
    payment_streams.ingest_feed(
        records, staging, quarantine_table, run
    ).awaitTermination()


@command
def replicate(
    spark,
    changes: str,
    replica: str,
    quarantine: str,
    checkpoint: str,
    snapshot: str = "",
    keep_running: bool = False,
):
    """Apply CDC messages from new Parquet files to the payment replica."""
    target = PaymentReplica(spark, replica)
    if snapshot:
        target.load_snapshot(read_lake_copy(spark, snapshot))
    messages = file_stream(spark, changes, schemas.PAYMENT_CHANGES_SCHEMA)
    quarantine_table = message_quarantine(spark, quarantine)
    run = _create_stream_run(checkpoint, keep_running)
    payment_streams.replicate_changes(
        messages, target, quarantine_table, run
    ).awaitTermination()


@command
def consume_topic(
    spark,
    source_format: str,
    source_options: str,
    archive: str,
    quarantine: str,
    replica: str,
    checkpoint: str,
    keep_running: bool = False,
):
    """Archive a broker topic's CDC records and apply them to a payment replica."""
    records = read_topic_stream(spark, source_format, json.loads(source_options))
    run = _create_stream_run(checkpoint, keep_running)
    ChangeTopic(spark, archive, quarantine, replica).follow(
        records, run
    ).awaitTermination()


@command
def name_table(spark, kind: str, folder: str, table: str):
    """Register the replica or a live table in the catalog so SQL always reads its current rows."""
    _UPSERTED_TABLES[kind](spark, folder).table.publish_as(
        CatalogTable.named(spark, table)
    )


@command
def follow(
    spark,
    live_table: str,
    source: str,
    target: str,
    checkpoint: str,
    keep_running: bool = False,
):
    """Incrementally update a live table from new files in its source folder."""
    table_type, read_stream = _LIVE_TABLES[live_table]
    run = _create_stream_run(checkpoint, keep_running)
    table_type(spark, target).follow(read_stream(spark, source), run).awaitTermination()


@command
def match_issues(
    spark,
    orders: str,
    statuses: str,
    target: str,
    checkpoint: str,
    keep_running: bool = False,
):
    """Join Parquet file streams of card orders and statuses to find which orders were issued."""
    order_stream = file_stream(spark, orders, schemas.CARD_ORDERS_SCHEMA)
    status_stream = file_stream(spark, statuses, schemas.CARD_STATUSES_SCHEMA)
    run = _create_stream_run(checkpoint, keep_running)
    card_streams.OrderIssues(spark, target).follow(
        order_stream, status_stream, run
    ).awaitTermination()


@command
def extract_payments(
    spark,
    url: str,
    jdbc_table: str,
    target: str,
    slices: int = 8,
    jdbc_properties: str = "",
):
    """Extract the staging table from a relational database into the lake."""
    extract_to_lake(
        _create_database(spark, url, jdbc_properties), jdbc_table, target, slices
    )


@command
def land_api(spark, urls: str, documents: str, output: str = ""):
    """Fetch the URLs listed in a text file and land the responses that are valid JSON."""
    responses = fetch_urls(spark.read.text(urls).toDF("url").where("url != ''"))
    _write_or_show(
        land_responses(responses, get_landed_documents_table(spark, documents)).drop(
            "document"
        ),
        output,
    )


@command
def load_raw(spark, table: str, people: str):
    """Append the current hour's name series to the raw layer and overwrite the people file."""
    now = time_literal(datetime.now(UTC).replace(tzinfo=None)).alias("clock")
    load_raw_layer(spark.range(1).select(now), CatalogTable.named(spark, table), people)


@command
def run_model(
    spark,
    sql_file: str,
    table: str,
    variables: str = "[{}]",
    incremental: bool = False,
    batch_key: str = "load_date",
    partition_by: str = "",
    sort_by: str = "",
):
    """Run a parameterized SQL model as a full refresh, or overwrite only the dates it returns."""
    sql_models.run_model(
        Path(sql_file).read_text(encoding="utf-8"),
        json.loads(variables),
        CatalogTable.named(spark, table),
        incremental=incremental,
        batch_key=batch_key,
        partition_by=_split_names(partition_by),
        sort_by=_split_names(sort_by),
    )


@command
def generate_extracts(
    spark, first: date, last: date, landing: str, rows: int = 100, seed: int = 1
):
    """Write reproducible test extracts for a date range to the landing folder."""
    land_card_extracts(
        spark, dict.fromkeys(days_between(first, last), rows), seed, landing
    )


@command
def generate_feed(
    spark, feed: str, day: date, rows: int = 10, first_row: int = 1, seed: int = 1
):
    """Append reproducible test records to a payment feed that starts on the given day."""
    row_numbers = spark.range(first_row, first_row + rows).toDF("row_no")
    payments = generate_payments_from_row_numbers(
        row_numbers, seed, datetime.combine(day, datetime.min.time())
    )
    to_json_records(payments).write.mode("append").parquet(feed)


@command
def query(spark, name: str, data: str, output: str = ""):
    """Run a named query on a folder of source tables."""
    _write_or_show(discover_queries()[name](spark, data), output)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    modules = (
        import_module(f"martwright.{package}.queries") for package in _QUERY_PACKAGES
    )
    return get_public_functions(*modules)


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    COMMANDS[name](spark or build_session(f"martwright {name}", spark_conf), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    kwargs = {"help": _OPTION_HELP.get(parameter.name)}
    if parameter.name == "name":
        kwargs = {
            "choices": sorted(discover_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        }
    if parameter.name == "live_table":
        kwargs = {"choices": list(_LIVE_TABLES)}
    if parameter.name == "kind":
        kwargs = {"choices": list(_UPSERTED_TABLES)}
    if parameter.annotation is bool:
        return kwargs | {"action": "store_true"}
    kwargs["type"] = _OPTION_TYPES[parameter.annotation]
    if parameter.default is parameter.empty:
        return kwargs | {"required": True}
    return kwargs | {"default": parameter.default}


def _build_mart_targets(
    spark, lake: str, run_log: str, warehouse: str
) -> mart_loads.MartTargets:
    table = mart_loads.mart_warehouse(CatalogTable.named(spark, warehouse))
    return mart_loads.MartTargets(MartLake(spark, lake), RunLog(spark, run_log), table)


def _create_database(spark, url: str, properties_file: str) -> Database:
    properties = (
        json.loads(Path(properties_file).read_text("utf-8")) if properties_file else {}
    )
    return Database(spark, url, properties)


def _split_names(names: str) -> list[str]:
    return names.replace(",", " ").split()


def _infer_schema(spark, folder: str) -> StructType:
    """Infer the schema with string partition columns, preserving paths such as ``code=007``."""
    with settings(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    ):
        return spark.read.parquet(folder).schema


def _create_stream_run(checkpoint: str, keep_running: bool) -> StreamRun:
    return StreamRun(checkpoint, EVERY_MINUTE if keep_running else None)


def _print_published(days: list[date]) -> None:
    print("published:", ", ".join(map(str, days)) or "no new day")


def _write_or_show(rows: DataFrame, output: str) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=60)
