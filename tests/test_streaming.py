"""Streaming tests covering late data, restarts and replay of interrupted micro-batches."""

from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest

from martwright.functions.rules import ISSUED, NOT_ISSUED
from martwright.mart.lake import MartLake
from martwright.monitoring.run_log import RunLog
from martwright.payments.changes import PaymentReplica, message_quarantine
from martwright.payments.feed import feed_quarantine
from martwright.payments.staging import StagingTable
from martwright.schemas import RUN_LOG_SCHEMA, SOURCE_TABLE_SCHEMAS
from martwright.sinks.merge_table import MergeTable
from martwright.sources.broker import SOURCE_RECORD_SCHEMA, read_topic_stream
from martwright.sources.card_extracts import (
    ORDERS_LAYOUT,
    STATUSES_LAYOUT,
    TRANSACTIONS_LAYOUT,
)
from martwright.streaming import cards, payments
from martwright.streaming.monitoring import LiveMonitoringTable, run_log_stream
from martwright.streaming.runs import StreamRun, file_stream
from martwright.streaming.topics import ChangeTopic
from tests.card_rows import DAY_1, DAY_2, land, mart_row
from tests.payment_rows import make_cdc_message, record
from tests.support import arrow_table, to_multiset, list_data_files, stopping_at, table

NOON = datetime(2024, 8, 1, 12)


class InterruptibleRun(StreamRun):
    """A run that can be interrupted between writing a batch and committing its checkpoint."""

    def start(self, stream, handle):
        def handle_then_finish(batch_df, batch_id):
            handle(batch_df, batch_id)
            self.finish_batch()

        return super().start(stream, handle_then_finish)

    def finish_batch(self):
        pass


@pytest.fixture
def catch_up(tmp_path):
    """Return a helper that interrupts a job before its checkpoint commit and replays the batch."""
    run = InterruptibleRun(str(tmp_path / "checkpoint"))

    def interrupt_and_restart(
        start_query, failure_point=(InterruptibleRun, "finish_batch")
    ):
        with stopping_at(*failure_point):
            start_query(run).awaitTermination()
        start_query(run).awaitTermination()

    return interrupt_and_restart


@pytest.fixture
def source(spark, tmp_path):
    """Return a factory for a source table's file stream and a function that appends rows to it."""
    file_counter = count()

    def create_source(table_name):
        source_dir = tmp_path / table_name
        schema = SOURCE_TABLE_SCHEMAS[table_name]
        source_dir.mkdir()

        def append_rows(*rows):
            pq.write_table(
                arrow_table(schema, rows), source_dir / f"{next(file_counter)}.parquet"
            )

        return file_stream(spark, str(source_dir), schema), append_rows

    return create_source


def paid(minutes: float, **fields) -> dict:
    return {
        "user_id": "user",
        "payment_ts": NOON + timedelta(minutes=minutes),
        **fields,
    }


def test_ingest_feed_deduplicates_within_and_across_batches(
    spark, tmp_path, catalog_table, source, catch_up
):
    stream, append_rows = source("payment_feed")
    staging = StagingTable(catalog_table)
    quarantine = feed_quarantine(spark, f"{tmp_path}/refused")
    for batch in ([record(2, "a"), record(1, "a")], [record(3, "a"), record(4, "b")]):
        append_rows(*batch)
        catch_up(partial(payments.ingest_feed, stream, staging, quarantine))
    assert to_multiset(staging.read(), "transaction_id", "arrival_seq") == to_multiset(
        [("a", 1), ("b", 4)]
    )
    quarantined = to_multiset(quarantine.read(), "arrival_seq", "reason")
    assert quarantined == to_multiset([(2, "repeated_key"), (3, "already_staged")])


def test_stale_update_does_not_restore_deleted_replica_row(spark, tmp_path, source):
    stream, append_rows = source("payment_changes")
    replica = PaymentReplica(spark, f"{tmp_path}/replica")
    quarantine = message_quarantine(spark, f"{tmp_path}/bad")
    checkpoint_path = f"{tmp_path}/run"
    query = payments.replicate_changes(
        stream, replica, quarantine, StreamRun(checkpoint_path, "1 second")
    )
    late_batch = [make_cdc_message(3, "u", 2, "a"), make_cdc_message(4, "x", 4, "b")]
    try:
        for batch in (
            [make_cdc_message(1, "d", 3, "a"), make_cdc_message(2, "c", 1, "b")],
            late_batch,
        ):
            append_rows(*batch)
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert to_multiset(replica.read(), "transaction_id", "seq") == to_multiset(
        [("b", 1)]
    )
    assert to_multiset(quarantine.read(), "message_id", "reason") == to_multiset(
        [(4, "unknown_op")]
    )


def test_topic_offsets_are_archived_and_counted_exactly_once(spark, tmp_path, catch_up):
    topic = ChangeTopic(
        spark, *(f"{tmp_path}/{name}" for name in ("archive", "bad", "replica"))
    )
    messages = [
        make_cdc_message(0, "c", 1, "a"),
        make_cdc_message(1, "c", 1, "b"),
        make_cdc_message(2, "d", 2, "a"),
    ]
    # The fifth value is deliberately corrupted.
    values = [*(message["message"].encode() for message in messages), None, b"\xff{"]
    (tmp_path / "topic").mkdir()
    stream = read_topic_stream(spark, "parquet", {"path": f"{tmp_path}/topic"})
    for file_name, offsets in {"first": [0, 1, 1, 4], "second": [0, 2, 3, 4]}.items():
        batch = arrow_table(
            SOURCE_RECORD_SCHEMA, [("t", 7, n, NOON, values[n]) for n in offsets]
        )
        pq.write_table(batch, tmp_path / "topic" / file_name)
        catch_up(partial(topic.follow, stream))
    assert to_multiset(topic.account()) == to_multiset(
        [(7, NOON.date(), 5, 1, 1, 1, 4)]
    )
    assert to_multiset(topic.archive.read(), "offset", "value") == to_multiset(
        enumerate(values)
    )


@pytest.mark.parametrize(
    "stop", [(InterruptibleRun, "finish_batch"), (MergeTable, "merge", 2)]
)
def test_merchant_totals_reflect_merchant_changes_and_deletes(
    spark, tmp_path, source, catch_up, stop
):
    stream, append_rows = source("payment_changes")
    totals = payments.MerchantTotals(spark, f"{tmp_path}/totals")

    def process_batch(*messages):
        append_rows(*messages)
        catch_up(partial(totals.follow, stream), stop)
        return to_multiset(
            totals.read(), "merchant_name", "payment_count", "total_amount"
        )

    inserts = (
        make_cdc_message(n, "c", 1, key, merchant_name="x", amount=n)
        for n, key in enumerate("abc")
    )
    assert process_batch(*inserts) == to_multiset([("x", 3, 3)])
    update = make_cdc_message(3, "u", 5, "a", merchant_name="y", amount=9)
    delete = make_cdc_message(4, "d", 5, "b")
    assert process_batch(update, delete) == to_multiset([("x", 1, 2), ("y", 1, 9)])
    stale_update = make_cdc_message(5, "u", 2, "b", merchant_name="z", amount=7)
    malformed = make_cdc_message(7, "u", None, "a")
    assert process_batch(
        stale_update, make_cdc_message(6, "u", 2, "c"), malformed
    ) == to_multiset([("y", 1, 9), (None, 1, 0)])
    assert to_multiset(totals.quarantine.read(), "message_id", "reason") == to_multiset(
        [(7, "bad_seq")]
    )


def test_late_payment_is_aggregated_into_its_event_time_hour(
    spark, tmp_path, source, catch_up
):
    stream, append_rows = source("payments")
    totals = payments.HourlyTotals(spark, f"{tmp_path}/totals")
    for batch in (
        [paid(1, amount=Decimal(5)), paid(600_000), {}],
        [paid(59, amount=Decimal(2))],
    ):
        append_rows(*batch)
        catch_up(partial(totals.follow, stream))
    latest_hour = NOON + timedelta(minutes=600_000)
    assert to_multiset(totals.read()) == to_multiset(
        [(NOON, None, 2, 7, 5), (latest_hour, None, 1, None, None)]
    )


def test_late_payment_merges_adjacent_sessions(spark, tmp_path, source, catch_up):
    stream, append_rows = source("payments")
    sessions = payments.PaymentSessions(spark, f"{tmp_path}/sessions")

    def process_batch(*rows):
        append_rows(*rows)
        catch_up(partial(sessions.follow, stream))
        return [
            row.payment_count
            for row in sessions.read().orderBy("session_start").collect()
        ]

    assert process_batch(paid(0), paid(0), paid(60), paid(90.01)) == [2, 1, 1]
    assert process_batch(paid(30)) == [4, 1]


def test_monitoring_table_updates_from_run_log(spark, tmp_path, catch_up):
    run_log = RunLog(spark, f"{tmp_path}/log")
    monitoring_table = LiveMonitoringTable(spark, f"{tmp_path}/table")
    for created_at in (NOON, NOON - timedelta(days=400)):
        run_log.append(table(spark, RUN_LOG_SCHEMA, [("", DAY_1, 5, created_at), {}]))
        catch_up(
            partial(monitoring_table.follow, run_log_stream(spark, f"{tmp_path}/log"))
        )
    assert to_multiset(monitoring_table.read()) == to_multiset(
        [("", DAY_1, 5, NOON, 2), (None, None, None, None, 2)]
    )


def test_first_transaction_is_updated_by_out_of_order_event(
    spark, tmp_path, source, catch_up
):
    stream, append_rows = source("card_transactions")
    first_transactions = cards.FirstTransactions(spark, f"{tmp_path}/first")
    earlier = NOON - timedelta(days=90)
    for event_time, amount, expected in [
        (NOON, 450, 450),
        (earlier, None, None),
        (earlier, 5, 5),
    ]:
        append_rows(
            {
                "card_num": "01",
                "transaction_datetime": event_time,
                "amount": amount and Decimal(amount),
            }
        )
        catch_up(partial(first_transactions.follow, stream))
        assert to_multiset(first_transactions.read()) == to_multiset(
            [("01", event_time, expected, expected == 450)]
        )


def test_orders_match_issuances_regardless_of_arrival_order(
    spark, tmp_path, source, catch_up
):
    (orders, append_orders), (statuses, append_statuses) = source("cards"), source(
        "card_status"
    )
    matches = cards.OrderIssues(spark, f"{tmp_path}/matches")
    window_end = NOON + timedelta(days=30)
    epsilon = timedelta(microseconds=1)

    def make_status(card_hash, event_time, status=ISSUED):
        return {
            "card_num_md5": card_hash,
            "status_datetime": event_time,
            "status": status,
        }

    append_orders(
        *({"card_num_md5": card_hash, "card_order_dt": NOON} for card_hash in "abc")
    )
    append_statuses(
        make_status("d", window_end),
        make_status("a", window_end),
        make_status("b", NOON, NOT_ISSUED),
    )
    catch_up(partial(matches.follow, orders, statuses), (MergeTable, "merge", 2))
    append_orders(
        *({"card_num_md5": card_hash, "card_order_dt": NOON} for card_hash in "cd")
    )
    append_statuses(
        make_status("a", NOON),
        make_status("b", NOON - epsilon),
        make_status("b", window_end + epsilon),
    )
    catch_up(partial(matches.follow, orders, statuses))

    issued = to_multiset(matches.read(), "card_num_md5", "issued_at")
    assert issued == to_multiset(
        [("a", NOON), ("b", None), ("c", None), ("d", window_end)]
    )


def test_daily_partition_is_built_once_all_three_extracts_arrive(
    spark, tmp_path, catch_up
):
    landing_dir = tmp_path / "landing"
    lake = MartLake(spark, f"{tmp_path}/lake")
    start_query = partial(cards.build_arriving_days, spark, str(landing_dir), lake)
    land(landing_dir, DAY_1, ["01"], [TRANSACTIONS_LAYOUT, ORDERS_LAYOUT])
    land(landing_dir, DAY_2, ["02"])
    catch_up(start_query)
    assert lake.days() == {DAY_2}
    day_2_files = list_data_files(tmp_path / "lake")

    land(landing_dir, DAY_1, ["01"], [STATUSES_LAYOUT])
    catch_up(start_query)
    assert to_multiset(lake.read()) == to_multiset(
        [mart_row(DAY_1, "01"), mart_row(DAY_2, "02")]
    )
    assert set(day_2_files) < set(list_data_files(tmp_path / "lake"))
