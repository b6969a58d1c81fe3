"""Tests comparing sketch estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.cards import estimates, queries
from tests.support import to_multiset, sql_rows


def by_day(data_dir: str, column: str) -> dict:
    values_by_day = defaultdict(list)
    for day, value in sql_rows(
        data_dir, f"SELECT load_date, {column} FROM card_transactions"
    ):
        if day is not None and value is not None:
            values_by_day[day].append(value)
    return values_by_day


def test_active_card_estimates_are_within_five_percent(spark, folder):
    cards_by_day = by_day(folder, "card_num")
    estimated = queries.approx_active_cards(spark, folder).collect()
    assert sorted(row.load_date for row in estimated) == sorted(cards_by_day)
    for day, *counts in estimated:
        for count, window_days in zip(counts, (1, 7, day.day), strict=True):
            exact_count = len(
                set().union(
                    *(
                        cards_by_day[d]
                        for d in cards_by_day
                        if 0 <= (day - d).days < window_days
                    )
                )
            )
            assert count == pytest.approx(exact_count, rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_rank_error(spark, folder):
    amounts_by_day = by_day(folder, "amount")
    estimated = queries.approx_amount_quantiles(spark, folder).collect()
    assert sorted(row.load_date for row in estimated) == sorted(amounts_by_day)
    for day, count, *quantiles in estimated:
        sorted_amounts = sorted(amounts_by_day[day])
        assert count == len(sorted_amounts) and quantiles == sorted(quantiles)
        for value, rank in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert value in sorted_amounts
            assert bisect_left(sorted_amounts, value) <= (rank + 0.002) * count + 1
            assert bisect_right(sorted_amounts, value) >= (rank - 0.002) * count - 1


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, folder):
    hot_keys = queries.approx_hot_keys(spark, folder).collect()
    for table, column in queries.MONITORED_KEY_COLUMNS:
        rows = sql_rows(
            folder, f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL"
        )
        exact_counts = Counter(value for (value,) in rows)
        estimated_counts = {
            value: count
            for name, value, count in hot_keys
            if name == f"{table}.{column}"
        }
        assert {
            value for value in exact_counts if exact_counts[value] >= 0.01 * len(rows)
        } <= set(estimated_counts)
        for value, count in estimated_counts.items():
            assert exact_counts[value] >= 0.005 * len(rows)
            assert abs(count - exact_counts[value]) <= max(0.002 * len(rows), 1)


def test_error_bounds_hold_beyond_sketch_capacity(spark, tmp_path):
    num_rows = 1_000_000
    transactions_df = spark.range(num_rows).selectExpr(
        "DATE '2024-07-01' AS load_date",
        "CAST(id / 100 AS decimal(18, 2)) AS amount",
        "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 250 = 1 THEN 'warm' "
        "ELSE CAST(id AS string) END AS card_num",
    )
    sketches = estimates.DailyCardSketches(spark, str(tmp_path))
    sketches.add(transactions_df.where("amount < 7000"))
    sketches.add(transactions_df.where("amount > 3000"))
    july, august = date(2024, 7, 1), date(2024, 8, 1)
    assert sketches.cards_between(july, august) == pytest.approx(
        0.986 * num_rows, rel=0.05
    )
    assert sketches.cards_between(august, august) == 0
    quantiles = (
        estimates.estimate_amount_quantiles(transactions_df)
        .select("p50", "p90", "p99")
        .first()
    )
    assert list(map(float, quantiles)) == pytest.approx([5_000, 9_000, 9_900], abs=20)
    frequent_df = estimates.find_frequent_values(
        {"cards": transactions_df.select("card_num")}
    )
    within_tolerance = F.abs(col("estimated_rows") - num_rows / 100) <= 0.002 * num_rows
    assert to_multiset(
        frequent_df.select("key_value", within_tolerance)
    ) == to_multiset([("hot", True)])
