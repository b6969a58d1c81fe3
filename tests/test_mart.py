"""Tests for the mart's business rules and query plan. All card data is synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from martwright.functions.rules import ISSUED, NOT_ISSUED
from martwright.mart.build import build_mart
from martwright.mart.checks import key_uniqueness
from martwright.schemas import (
    CARD_ORDERS_SCHEMA,
    CARD_STATUSES_SCHEMA,
    CARD_TRANSACTIONS_SCHEMA,
)
from martwright.session import settings
from martwright.sources.card_extracts import CardExtracts
from martwright.sources.tables import read_card_tables
from martwright.workspace import materialize
from tests.awkward_data import DAYS, md5
from tests.card_rows import DAY_1, DAY_2, ORDERED_AT
from tests.support import LOW_SKEW_THRESHOLD_CONFIG, to_multiset, get_final_plan, table

TEN = datetime(2024, 7, 3, 10)
ELEVEN = datetime(2024, 7, 3, 11)

# Each case: transactions as (amount, time), statuses, expected (transaction_level, status_flag) rows.
CASES = {
    "later and larger": (
        [("10", TEN), ("450", ELEVEN)],
        [ISSUED, ISSUED],
        [(False, True)],
    ),
    "tie goes to the larger number": (
        [("99.50", TEN), ("450", TEN)],
        [ISSUED],
        [(True, True)],
    ),
    "tie with a null amount": ([(None, TEN), ("450", TEN)], [ISSUED], [(True, True)]),
    "exactly the threshold": ([("300", TEN)], [ISSUED], [(False, True)]),
    "cents over the threshold": ([("300.50", TEN)], [ISSUED], [(True, True)]),
    "two statuses": (
        [("301", TEN)],
        [ISSUED, NOT_ISSUED],
        [(True, True), (True, False)],
    ),
    "two unissued statuses": (
        [("20", TEN)],
        [NOT_ISSUED, "blocked"],
        [(False, False)] * 2,
    ),
    "null amount and status": (
        [(None, TEN), ("450", ELEVEN)],
        [None],
        [(False, False)],
    ),
    "no time": ([("20", None)], [ISSUED], []),
    "no transaction": ([], [ISSUED], []),
    "no status": ([("20", TEN)], [], []),
}


def make_single_card_extracts(
    spark, purchases, statuses, order_day=DAY_1, card="01"
) -> CardExtracts:
    transactions = [
        (card, amount and Decimal(amount), time, DAY_1) for amount, time in purchases
    ]
    return CardExtracts(
        table(
            spark,
            CARD_ORDERS_SCHEMA,
            [(md5("01"), ORDERED_AT, "page", None, order_day)],
        ),
        table(
            spark,
            CARD_STATUSES_SCHEMA,
            [(status, None, card, md5("01"), DAY_1) for status in statuses],
        ),
        table(spark, CARD_TRANSACTIONS_SCHEMA, transactions),
    )


@pytest.mark.parametrize("case", CASES)
def test_transaction_level_and_status_flag(spark, case):
    purchases, statuses, expected = CASES[case]
    mart = build_mart(make_single_card_extracts(spark, purchases, statuses))
    assert to_multiset(mart, "transaction_level", "status_flag") == to_multiset(
        expected
    )


def test_joins_do_not_match_across_load_dates_or_on_null_keys(spark):
    assert build_mart(
        make_single_card_extracts(spark, [("20", TEN)], [ISSUED], order_day=DAY_2)
    ).isEmpty()
    assert build_mart(
        make_single_card_extracts(spark, [("20", TEN)], [ISSUED], card=None)
    ).isEmpty()


def test_threshold_is_configurable(spark):
    mart = build_mart(
        make_single_card_extracts(spark, [("20", TEN)], [ISSUED]),
        threshold=Decimal("19.99"),
    )
    assert mart.first().transaction_level


def test_full_build_matches_daily_builds_and_ignores_duplicates(spark, awkward_folder):
    extracts = read_card_tables(spark, awkward_folder)
    full_rows = to_multiset(build_mart(extracts))
    daily_marts = [build_mart(extracts.loaded_between(day, day)) for day in DAYS]
    assert full_rows and full_rows == to_multiset(
        row for mart in daily_marts for row in mart.collect()
    )
    assert full_rows == to_multiset(
        build_mart(CardExtracts(*(df.union(df) for df in extracts)))
    )


def test_duplicates_in_all_inputs_do_not_cause_join_fan_out(spark):
    extracts = make_single_card_extracts(spark, [("20", TEN)], [ISSUED])
    duplicated = CardExtracts(
        *(df.selectExpr("*", "explode(sequence(1, 100000))") for df in extracts)
    )
    assert build_mart(duplicated).count() == 1
    assert key_uniqueness(duplicated).first().total_rows == 10**15


def test_aqe_splits_both_joins_for_skewed_card(spark):
    extracts = make_single_card_extracts(spark, [("20", TEN)], [ISSUED])
    base_df = spark.range(0, 100_000, numPartitions=8).withColumn(
        "load_date", lit(DAY_1)
    )
    orders = base_df.selectExpr(
        "load_date", "md5('01') AS card_num_md5", "md5(string(id)) AS url"
    )
    statuses = base_df.selectExpr(
        "load_date", "'01' AS card_num", "md5('0' || id) AS card_num_md5"
    )
    skewed = CardExtracts(
        orders.to(CARD_ORDERS_SCHEMA),
        statuses.to(CARD_STATUSES_SCHEMA),
        extracts.transactions,
    )
    with settings(spark, LOW_SKEW_THRESHOLD_CONFIG):
        materialized = CardExtracts(*map(materialize, skewed))
        plan = get_final_plan(build_mart(materialized).groupBy().count())
    assert plan.count("SortMergeJoin(skew=true)") == 2


def test_plan_pushes_down_date_filter_prunes_columns_and_avoids_slow_operators(
    spark, sample_folder
):
    mart = build_mart(
        read_card_tables(spark, sample_folder).loaded_between(DAY_1, DAY_2)
    )
    plan = get_final_plan(mart)
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 3
    assert all(f"GreaterThanOrEqual(load_date,{DAY_1})" in scan for scan in scans)
    assert not any(
        unused in scan for scan in scans for unused in ("file_date", "status_datetime")
    )
    assert not any(
        node in plan for node in ("Python", "Cartesian", "NestedLoop", "SortAggregate")
    )
