"""Tests for the value ranges, referential integrity and reproducibility of synthetic data."""

import math
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest

from martwright.extracts.lines import build_validation_report
from martwright.functions.rules import ISSUED, NOT_ISSUED, PAYMENT_METHODS
from martwright.mart.build import build_mart
from martwright.payments.feed import parse_feed
from martwright.schemas import PAYMENTS_SCHEMA
from martwright.sources.landing import LandingFolder, read_extract_lines
from martwright.synthetic import queries
from martwright.synthetic.cards import generate_card_extracts, land_card_extracts
from martwright.synthetic.payments import (
    to_json_records,
    generate_payments,
    generate_payments_from_row_numbers,
)
from tests.awkward_data import md5
from tests.card_rows import DAY_1, DAY_2
from tests.support import to_multiset, sql_rows

START = datetime(2024, 8, 1)
UUID_PATTERN = r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def assert_uniform(values, options) -> None:
    """Assert that each option's count is within five standard deviations of its expected count."""
    counts = Counter(values)
    weights = Counter(options)
    assert set(counts) == set(weights)
    for option, weight in weights.items():
        sample_size = counts.total()
        prob = weight / weights.total()
        assert abs(counts[option] - sample_size * prob) <= 5 * math.sqrt(
            sample_size * prob * (1 - prob)
        )


def test_card_extracts_have_referential_integrity_and_uniform_values(spark):
    extracts = generate_card_extracts(spark, {DAY_1: 4_000}, seed=1)
    orders, statuses, transactions = (df.collect() for df in extracts)
    midnight = datetime.combine(DAY_1, datetime.min.time())
    one_day = timedelta(days=1)

    card_hashes = {order.card_num_md5 for order in orders}
    assert len(card_hashes) == len(orders) == len(statuses) == 4_000
    assert "card_num" not in extracts.orders.columns
    assert_uniform(
        ((midnight - order.card_order_dt) / one_day for order in orders), range(1, 31)
    )
    assert_uniform(
        (o.url for o in orders), (f"http://example.com/page{n}" for n in range(1, 11))
    )
    assert all(re.fullmatch(r"session_[1-9][0-9]{5}", order.cookie) for order in orders)

    assert_uniform((row.status for row in statuses), (ISSUED, NOT_ISSUED))
    assert_uniform(
        ((midnight - row.status_datetime) / one_day for row in statuses), range(1, 11)
    )
    for row in statuses:
        assert re.fullmatch(r"[0-9]{16}", row.card_num) and row.card_num_md5 == md5(
            row.card_num
        )
        assert (row.card_num_md5 in card_hashes) == (row.status == ISSUED)

    issuance_counts = Counter(
        (s.card_num, s.status_datetime.date()) for s in statuses if s.status == ISSUED
    )
    transaction_counts = Counter(
        (t.card_num, t.transaction_datetime.date(), t.amount) for t in transactions
    )
    assert Counter(key[:2] for key in transaction_counts) == issuance_counts
    assert_uniform(transaction_counts.values(), range(1, 6))
    assert_uniform((t.transaction_datetime.minute for t in transactions), range(1, 31))
    assert all(1 <= amount <= 500 for _, _, amount in transaction_counts)


def test_daily_extracts_depend_only_on_date_row_count_and_seed(spark):
    def generate_first_day(rows_per_day, seed):
        extracts = generate_card_extracts(spark, rows_per_day, seed)
        return [to_multiset(df) for df in extracts.loaded_between(DAY_1, DAY_1)]

    assert generate_first_day({DAY_1: 50}, 1) == generate_first_day(
        {DAY_2: 9, DAY_1: 50}, 1
    )
    assert generate_first_day({DAY_1: 50}, 1) != generate_first_day({DAY_1: 50}, 2)
    with pytest.raises(ValueError, match="a day has"):
        generate_card_extracts(spark, {DAY_1: -1}, 1)


def test_landed_extracts_overwrite_existing_files_and_are_valid_mart_input(
    spark, tmp_path
):
    land_card_extracts(spark, {DAY_1: 80, DAY_2: 80}, 1, str(tmp_path))
    land_card_extracts(spark, {DAY_1: 30, DAY_2: 0}, 2, str(tmp_path))

    landing = LandingFolder(spark, str(tmp_path))
    assert landing.complete_days() == {DAY_1, DAY_2}
    landed = landing.read([DAY_1, DAY_2])
    generated = generate_card_extracts(spark, {DAY_1: 30}, 2)
    assert [to_multiset(df) for df in landed] == [
        to_multiset(df.drop("file_date")) for df in generated
    ]
    assert set(to_multiset(build_mart(landed), "status_flag")) == {(True,)}
    report_df = build_validation_report(read_extract_lines(spark, str(tmp_path)))
    assert to_multiset(report_df.drop("file_name", "accepted_lines")) == to_multiset(
        [(1, 0, 0, 0)] * 6
    )


def test_synthetic_row_counts_match_source_tables(spark, folder):
    orders_df = queries.generate_card_test_extracts(spark, folder).where(
        "entity = 'cards'"
    )
    expected_daily_counts = sql_rows(
        folder, "SELECT file_date, count(*) FROM cards GROUP BY ALL"
    )
    assert to_multiset(orders_df.groupBy("load_date").count()) == to_multiset(
        expected_daily_counts
    )
    expected_row_numbers = sql_rows(folder, "SELECT row_number() OVER () FROM payments")
    assert to_multiset(
        queries.generate_payment_test_records(spark, folder), "row_no"
    ) == to_multiset(expected_row_numbers)


def test_payment_fields_are_non_null_uniform_and_independent(spark):
    payments = generate_payments(spark, 12_000, 1, START).collect()
    assert len({payment.transaction_id for payment in payments}) == 12_000
    for payment in payments:
        assert None not in payment and 10 <= payment.amount <= 1_000
        assert payment.payment_ts == START + timedelta(seconds=6 * (payment.row_no - 1))
        assert re.fullmatch(UUID_PATTERN, payment.transaction_id)
        assert re.fullmatch(UUID_PATTERN, payment.affiliate_id)
        assert [int(octet) <= 255 for octet in payment.ip_address.split(".")] == [
            True
        ] * 4
    assert_uniform(
        (
            (p.currency, p.payment_method, p.voucher_code, p.amount > 505)
            for p in payments
        ),
        (
            (currency, method, voucher, is_high_amount)
            for currency in ("USD", "GBP")
            for method in PAYMENT_METHODS
            for voucher in ("", "", "DISCOUNT10")
            for is_high_amount in (False, True)
        ),
    )


def test_payments_are_independent_of_partitioning_and_round_trip_through_json(spark):
    payments_df = generate_payments(spark, 200, 1, START)
    row_numbers_df = spark.range(200, 0, -1, numPartitions=3).toDF("row_no")
    assert to_multiset(
        generate_payments_from_row_numbers(row_numbers_df, 1, START)
    ) == to_multiset(payments_df)
    parsed_df = parse_feed(to_json_records(payments_df)).where("fault IS NULL")
    assert to_multiset(parsed_df, "arrival_seq", *PAYMENTS_SCHEMA.names) == to_multiset(
        payments_df
    )
