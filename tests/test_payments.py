"""Tests for the deduplicated payment staging load and change data capture (CDC)."""

import json
from datetime import UTC, datetime
from decimal import Decimal
from itertools import permutations

import pytest

from martwright.learning.anomalies import anomaly_scores
from martwright.payments import changes, feed
from martwright.payments.health import find_change_gaps
from martwright.payments.staging import StagingTable
from martwright.payments.velocity import recent_activity
from martwright.schemas import (
    PAYMENT_CHANGES_SCHEMA,
    PAYMENT_FEED_SCHEMA,
    PAYMENTS_SCHEMA,
)
from martwright.session import settings
from martwright.sinks.partitions import PartitionedFiles
from martwright.sources.broker import normalize_broker_records, with_messages
from martwright.sources.tables import read_table
from martwright.workspace import Workspace
from tests.payment_rows import make_cdc_message, record
from tests.support import (
    NO_BROADCAST_CONFIG,
    to_multiset,
    list_data_files,
    get_final_plan,
    stopping_at,
    table,
)

INPUT_RECORDS = [
    record(1, "staged", amount=1),
    record(2, "new", amount=2),
    record(3, "new", amount=3),
    record(4, None),
    record(5, "second try", amount="n/a"),
    record(6, "second try", timestamp="soon", amount="n/a"),
    record(7, "second try", city="x" * 256, timestamp="soon"),
    record(8, "second try", city="я" * 255, amount="8"),
    {"arrival_seq": 9, "payload": '{"transactionId": "cut off"'},
]
EXPECTED_REJECT_REASONS = {
    1: "already_staged",
    3: "repeated_key",
    4: "null_key",
    5: "bad_amount",
    6: "bad_timestamp",
    7: "too_long",
    9: "malformed",
}


@pytest.fixture
def staging(spark, catalog_table):
    staging_table = StagingTable(catalog_table, buckets=4)
    staging_table.append(
        table(
            spark,
            PAYMENTS_SCHEMA,
            [{"transaction_id": "staged", "amount": Decimal(99)}],
        )
    )
    return staging_table


@pytest.mark.parametrize(
    "stop", [(StagingTable, "append"), (PartitionedFiles, "replace")]
)
def test_load_feed_keeps_first_valid_record_across_crashes_and_retries(
    spark, tmp_path, staging, stop
):
    input_df = table(spark, PAYMENT_FEED_SCHEMA, INPUT_RECORDS)
    quarantine = feed.feed_quarantine(spark, str(tmp_path))
    with stopping_at(*stop):
        feed.load_feed(input_df, staging, quarantine, batch_id=7)
    for _ in range(2):
        feed.load_feed(input_df, staging, quarantine, batch_id=7)
        amounts = to_multiset(staging.read(), "transaction_id", "amount")
        assert amounts == to_multiset([("staged", 99), ("new", 2), ("second try", 8)])
        assert to_multiset(
            quarantine.read(), "arrival_seq", "reason", "payload"
        ) == to_multiset(
            (seq, reason, INPUT_RECORDS[seq - 1]["payload"])
            for seq, reason in EXPECTED_REJECT_REASONS.items()
        )


def test_key_lookup_prunes_buckets_and_columns_for_large_batch(spark, staging):
    ids = spark.range(4_000).selectExpr("string(id) AS transaction_id")
    staging.append(ids)
    batch = ids.where("pmod(xxhash64(transaction_id), 4) = 2")
    staged = staging.read_keys(batch)
    assert staged.count() == batch.count() > 500
    assert all("shard=2" in file for file in staged.inputFiles())
    records = batch.selectExpr(
        "1L AS arrival_seq", "transaction_id", "string(NULL) AS fault"
    )
    plan = get_final_plan(feed.with_rejection_reason(records, staged))
    assert "ReadSchema: struct<transaction_id:string,arrival_seq:bigint>" in plan


def test_repeated_appends_keep_file_count_bounded_and_ids_unique(spark, catalog_table):
    staging = StagingTable(
        catalog_table, buckets=2, files_per_shard=8, shard_bytes=3_500
    )
    for batch_id in range(50):
        batch = spark.range(batch_id * 10, batch_id * 10 + 20).selectExpr(
            "string(id) transaction_id"
        )
        staging.append(
            batch.join(staging.read_keys(batch), "transaction_id", "left_anti")
        )
    assert to_multiset(staging.read(), "transaction_id") == to_multiset(
        (str(n),) for n in range(510)
    )
    files = list_data_files(catalog_table.location())
    num_shards = len({file.parent for file in files})
    assert 2 < num_shards <= 10 and len(files) <= 2 * 8 + num_shards
    assert StagingTable(catalog_table, buckets=99).buckets == 2


@pytest.mark.parametrize("report", [recent_activity, anomaly_scores])
def test_reports_limit_scans_and_shuffles_for_skewed_user(
    spark, awkward_folder, tiny_tasks, report
):
    with settings(spark, NO_BROADCAST_CONFIG):
        plan = get_final_plan(report(read_table(spark, awkward_folder, "payments")))
    assert plan.count("FileScan") <= 3 and plan.count("Exchange") <= 5


def test_amounts_are_rounded_from_exact_json_literal(spark):
    expected = {
        "1.234567890123456789e15": "1234567890123456.79",
        "-125E-3": "-0.12",
        "1.35e-1": "0.14",
        "5.00000000000000000000000000000000000000001e-3": "0.01",
        "0.005" + "0" * 60 + "1": "0.01",
        "0.005" + "0" * 60: "0.00",
        "0." + "0" * 50 + "7e+52": "70.00",
        "1e-99999999999": "0.00",
        "0e99999999999": "0.00",
        "1e16": "bad_amount",
        '"1e2"': "bad_amount",
        "true": "bad_amount",
        "[1]": "bad_amount",
        "0." + "1" * 300: "too_long",
        "01": "malformed",
        "1.": "malformed",
    }
    payloads = [
        {"payload": f'{{"transactionId": "a", "amount": {raw_amount}}}'}
        for raw_amount in expected
    ]
    parsed = feed.parse_feed(table(spark, PAYMENT_FEED_SCHEMA, payloads)).collect()
    assert [row.fault or str(row.amount) for row in parsed] == list(expected.values())


def test_nested_values_parse_as_null_and_scalars_keep_original_text(spark):
    after_images = [
        '{"transaction_id": {"x": 1}}',
        '{"transaction_id": 7, "city": [1, ":2", {"a": 1, "a": 2}], "user_id": 1.10}',
        r'{"transaction_id": "#1#", "city": "[\"a\": 1]", "user_id": true}',
    ]
    messages = [
        {"message": f'{{"op": "c", "seq": 1, "after": {image}}}'}
        for image in after_images
    ]
    messages += [make_cdc_message(0, "c", seq, "a") for seq in (1.0, "1", 2**63)]
    parsed = changes.parse_messages(table(spark, PAYMENT_CHANGES_SCHEMA, messages))
    assert parsed.select("reason", "transaction_id", "city", "user_id").collect() == [
        ("null_key", None, None, None),
        (None, "7", None, "1.10"),
        (None, "#1#", '["a": 1]', "true"),
        *[("bad_seq", "a", None, None)] * 3,
    ]


def test_parse_feed_preserves_field_values(spark):
    payload = (
        '{"transactionId": " a ", "timestamp": "2024-03-10 02:30:00.000001", '
        '"amount": 1234567890123456.785, "voucherCode": "", "unknown": {"x": 1}}'
    )
    parsed = feed.parse_feed(
        table(spark, PAYMENT_FEED_SCHEMA, [{"payload": payload}])
    ).first()
    assert (parsed.fault, parsed.transaction_id) == (None, " a ")
    assert (parsed.voucher_code, parsed.city) == ("", None)
    assert parsed.payment_ts == datetime(2024, 3, 10, 2, 30, 0, 1)
    assert parsed.amount == Decimal("1234567890123456.78")


def test_filters_do_not_duplicate_json_parsing(spark, awkward_folder):
    records = feed.parse_feed(read_table(spark, awkward_folder, "payment_feed"))
    messages = changes.parse_messages(
        read_table(spark, awkward_folder, "payment_changes")
    )
    assert get_final_plan(records.where("fault IS NULL")).count("from_json") == 1
    assert (
        get_final_plan(changes.select_valid_changes(messages)).count("from_json") == 1
    )


def test_undecodable_messages_are_quarantined_with_reason(spark, tmp_path):
    messages = [
        make_cdc_message(1, "c", 1, "a", amount="n/a", city="kept"),
        make_cdc_message(2, "t", 2, "a"),
        make_cdc_message(3, "u", None, "a"),
        make_cdc_message(4, "d", 4, None),
        {"message_id": 5, "message": "{"},
        {"message_id": 6, "message": None},
    ]
    quarantine = changes.message_quarantine(spark, str(tmp_path))
    batch = table(spark, PAYMENT_CHANGES_SCHEMA, messages)
    decoded = changes.decode_messages(batch, quarantine, Workspace(spark), batch_id=7)
    assert to_multiset(decoded, "message_id", "amount", "city") == to_multiset(
        [(1, None, "kept")]
    )
    reasons = ["unknown_op", "bad_seq", "null_key", "malformed"]
    expected = zip(
        (message["message"] for message in messages[1:5]), reasons, strict=True
    )
    assert to_multiset(quarantine.read(), "message", "reason") == to_multiset(expected)


def test_replica_is_independent_of_batch_order(spark, tmp_path):
    snapshot = table(
        spark,
        PAYMENTS_SCHEMA,
        [{"transaction_id": key, "city": "old"} for key in "abcd"],
    )
    batches = [
        [
            make_cdc_message(1, "c", 1, "a"),
            make_cdc_message(2, "d", 1, "b"),
            make_cdc_message(3, "u", 5, "c", city="lost tie"),
        ],
        [
            make_cdc_message(4, "d", 3, "a"),
            make_cdc_message(5, "c", 2, "b", city="reborn"),
        ],
        [
            make_cdc_message(6, "u", 2, "a", city="too late"),
            make_cdc_message(7, "u", 5, "c"),
        ],
    ]
    for index, batch_order in enumerate(permutations(batches)):
        replica = changes.PaymentReplica(spark, f"{tmp_path}/{index}")
        replica.load_snapshot(snapshot)
        for batch in batch_order:
            parsed = changes.parse_messages(table(spark, PAYMENT_CHANGES_SCHEMA, batch))
            replica.apply(changes.select_valid_changes(parsed))
        cities = to_multiset(replica.read(), "transaction_id", "city")
        assert cities == to_multiset([("b", "reborn"), ("c", None), ("d", "old")])


def test_broker_records_preserve_offset_order_and_utc_timestamps(spark):
    def make_broker_record(partition, offset, key, city):
        value = make_cdc_message(0, "u", 1, key, city=city)["message"].encode()
        return (
            "topic",
            partition,
            offset,
            datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
            value,
        )

    rows = [
        make_broker_record(3, 9, "a", "older"),
        make_broker_record(3, 10, "a", "newer"),
        make_broker_record(4, 9, "b", "only"),
    ]
    broker_schema = (
        "topic string, partition int, offset long, timestamp timestamp, value binary"
    )
    parsed = changes.parse_messages(
        with_messages(normalize_broker_records(table(spark, broker_schema, rows)))
    )
    assert len(to_multiset(parsed, "partition_no", "message_id")) == 3
    assert to_multiset(parsed, "timestamp") == {(datetime(2024, 3, 10, 2, 30),): 3}
    assert to_multiset(changes.deciding_changes(parsed), "city") == to_multiset(
        [("newer",), ("only",)]
    )


def test_missing_cdc_message_is_detected_at_next_change(spark):
    def make_update_message(seq, key, before, after):
        images = {
            "before": {"amount": before},
            "after": {"transaction_id": key, "amount": after},
        }
        return {
            "message_id": seq,
            "message": json.dumps({"op": "u", "seq": seq, **images}),
        }

    snapshot = table(
        spark, PAYMENTS_SCHEMA, [{"transaction_id": "a", "amount": Decimal(1)}]
    )
    change_log = [
        make_update_message(1, "a", 1, 2),
        make_update_message(2, "a", 2, 3),
        make_cdc_message(3, "d", 3, "a"),
    ]
    change_log += [
        make_cdc_message(4, "c", 4, "a"),
        make_update_message(5, "a", None, 4),
    ]

    def find_gaps_without(missing_id):
        remaining_df = table(
            spark,
            PAYMENT_CHANGES_SCHEMA,
            [m for m in change_log if m["message_id"] != missing_id],
        )
        return list(
            to_multiset(find_change_gaps(remaining_df, snapshot), "seq", "finding")
        )

    assert find_gaps_without(None) == []
    assert find_gaps_without(1) == [(2, "amount_differs")]
    assert find_gaps_without(3) == [(4, "inserts_live_row")]
    assert find_gaps_without(4) == [(5, "changes_absent_row")]
