"""Payment loads and reports over a source table directory. Each load writes to a new workspace."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.payments import changes, feed, health, reports, rings, velocity
from martwright.payments.staging import StagingTable
from martwright.schemas import PAYMENTS_SCHEMA
from martwright.sinks.catalog import CatalogTable
from martwright.sources.tables import read_table
from martwright.workspace import Workspace, run_concurrently


def payment_staging_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert new, valid feed records into a copy of the staging table and return its rows."""
    work = Workspace(spark)
    staging = StagingTable(CatalogTable.in_workspace(work, "stage", "payments"))
    staging.append(read_table(spark, sf_dir, "payments"))
    quarantine = feed.feed_quarantine(spark, work.path("quarantine"))
    feed.load_feed(
        read_table(spark, sf_dir, "payment_feed"), staging, quarantine, batch_id=0
    )
    return staging.read().select(*PAYMENTS_SCHEMA.names)


def payment_staging_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the feed records the staging load rejects and return them with the reason."""
    work = Workspace(spark)
    parsed_df = work.keep(feed.parse_feed(read_table(spark, sf_dir, "payment_feed")))
    validated_df = feed.with_rejection_reason(
        parsed_df, read_table(spark, sf_dir, "payments")
    )
    quarantine = feed.feed_quarantine(spark, work.path("quarantine"))
    feed.quarantine_refused(validated_df, quarantine, batch_id=0)
    return quarantine.read().select("arrival_seq", "transaction_id", "reason")


def feed_key_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find payment IDs whose dropped duplicates differ in amount from the retained row."""
    staged_df = read_table(spark, sf_dir, "payments")
    return feed.find_amount_conflicts(
        read_table(spark, sf_dir, "payment_feed"), staged_df
    )


def payment_feed_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report feed volume, invalid records and latency by hour received."""
    return health.feed_health(read_table(spark, sf_dir, "payment_feed"))


def payment_change_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find CDC events inconsistent with the row's prior state, which indicates lost messages."""
    snapshot_df = read_table(spark, sf_dir, "payments")
    return health.find_change_gaps(
        read_table(spark, sf_dir, "payment_changes"), snapshot_df
    )


def payment_changes_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode CDC messages into typed rows, quarantining those that cannot be decoded."""
    return _decoded_changes(Workspace(spark), sf_dir)


def payment_changes_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the staging table's lake replica after merging all inserts, updates and deletes."""
    work = Workspace(spark)
    replica = changes.PaymentReplica(spark, work.path("replica"))
    load_snapshot = partial(
        replica.load_snapshot, read_table(spark, sf_dir, "payments")
    )
    _, changes_df = run_concurrently(
        spark, load_snapshot, partial(_decoded_changes, work, sf_dir)
    )
    replica.apply(changes_df)
    return replica.read().drop("seq")


def payment_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and return the audit table containing every version of each payment."""
    work = Workspace(spark)
    history_table = CatalogTable.in_workspace(work, "stage", "payment_versions")
    history_table.rebuild(changes.version_history(_decoded_changes(work, sf_dir)))
    return history_table.read()


def payment_dashboard_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate payments per currency for every combination of day, country and method."""
    return reports.dashboard_totals(read_table(spark, sf_dir, "payments"))


def top_merchants_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five merchants by revenue for each country and currency."""
    return reports.top_merchants(read_table(spark, sf_dir, "payments"))


def affiliate_voucher_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each affiliate's payment count, voucher usage and revenue by payment method."""
    return reports.affiliate_totals(read_table(spark, sf_dir, "payments"))


def payment_velocity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each payment with its user's activity over the trailing hour."""
    return velocity.recent_activity(read_table(spark, sf_dir, "payments"))


def shared_address_user_rings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find rings of users linked by shared IP addresses and report their voucher usage."""
    return rings.address_rings(read_table(spark, sf_dir, "payments"))


def _decoded_changes(work: Workspace, sf_dir: str) -> DataFrame:
    quarantine = changes.message_quarantine(work.spark, work.path("quarantine"))
    messages_df = read_table(work.spark, sf_dir, "payment_changes")
    return changes.decode_messages(messages_df, quarantine, work, batch_id=0)
