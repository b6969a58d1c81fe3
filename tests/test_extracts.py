"""Tests for extract ingestion, pseudonymization and sampling. Malformed lines are synthetic."""

import hashlib
import math
from datetime import datetime

import pytest

from martwright.extracts import ingest, queries, sharing
from martwright.extracts.arrivals import DEFAULT_FIRST_DAY, build_arrival_calendar
from martwright.extracts.inference import infer_column_types
from martwright.extracts.quarantine import get_line_quarantine
from martwright.mart.lake import MartLake
from martwright.schemas import EXTRACT_LINES_SCHEMA
from martwright.session import settings
from martwright.sources.card_extracts import TRANSACTIONS_LAYOUT
from martwright.sources.delimited import read_delimited
from martwright.sources.landing import read_extract_lines
from martwright.sources.tables import read_card_tables, read_table
from tests.card_rows import DAY_1, DAY_2, land, mart_row
from tests.support import to_multiset, sql_rows, table

ROWS_PER_CARD_SQL = """
    SELECT card_num,
           (SELECT count(*) FROM card_status s WHERE s.card_num = known.card_num),
           (SELECT count(*) FROM card_transactions t WHERE t.card_num = known.card_num),
           (SELECT count(*)
            FROM (SELECT DISTINCT card_num, card_num_md5 FROM card_status) s
            JOIN cards USING (card_num_md5)
            WHERE s.card_num = known.card_num)
    FROM (SELECT card_num FROM card_status UNION SELECT card_num FROM card_transactions) known
    WHERE card_num IS NOT NULL
"""


def test_reingesting_file_replaces_its_valid_and_quarantined_rows(spark, tmp_path):
    target = ingest.TypedExtracts(spark, str(tmp_path / "typed"))
    quarantine = get_line_quarantine(spark, str(tmp_path / "quarantine"))

    def ingest_and_read(day, amount):
        landing_dir = tmp_path / f"{day} {amount}"
        land(landing_dir, day, [f"card of {day}"], [TRANSACTIONS_LAYOUT], amount)
        ingest.ingest_lines(
            read_extract_lines(spark, str(landing_dir)), target, quarantine
        )
        return to_multiset(target.read().transactions, "file_date", "amount")

    ingest_and_read(DAY_2, "5")
    assert ingest_and_read(DAY_1, "1") == to_multiset([(DAY_1, 1), (DAY_2, 5)])
    assert ingest_and_read(DAY_1, "12,50") == to_multiset([(DAY_2, 5)])
    (quarantined_row,) = quarantine.read().collect()
    assert (quarantined_row.file_name, quarantined_row.reason) == (
        TRANSACTIONS_LAYOUT.file_name(DAY_1),
        "bad_value",
    )
    assert ";12,50;" in quarantined_row.line_text
    assert ingest_and_read(DAY_1, "2") == to_multiset([(DAY_1, 2), (DAY_2, 5)])
    assert quarantine.read().isEmpty()


def test_mart_loads_valid_lines_and_quarantines_malformed_lines(spark, tmp_path):
    land(tmp_path / "landing", DAY_1, ["01", "0;2"])
    lake = MartLake(spark, str(tmp_path / "lake"))
    ingest.load_mart_from_lines(read_extract_lines(spark, f"{tmp_path}/landing"), lake)
    assert to_multiset(lake.read()) == to_multiset([mart_row(DAY_1, "01")])
    assert to_multiset(lake.quarantine.read(), "reason") == to_multiset(
        [("bad_shape",)] * 2
    )


def test_line_ids_preserve_file_order_across_partitions(spark, tmp_path):
    lines = [f"line {number}" for number in range(3_000)]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4_096}):
        lines_df = read_extract_lines(spark, str(tmp_path))
        assert lines_df.rdd.getNumPartitions() > 4
        assert [row.line_text for row in sorted(lines_df.collect())] == lines


def test_infers_narrowest_compatible_type_per_column(spark):
    lines = [
        "card_num;whole;mixed;long;day;time;blank;word",
        "01;-1;1;1234567890123456789;2024-02-29;2024-02-29 10:00:00;;2024-02-30",
        '02;"2";1.5;1;;2024-03-01 00:00:00;"";2024-02-29',
        "too;few",
    ]
    lines_df = table(
        spark,
        EXTRACT_LINES_SCHEMA,
        [(n, "any name", line) for n, line in enumerate(lines + lines)],
    )
    inferred_columns = infer_column_types(lines_df).orderBy("position").collect()
    assert [column.inferred_type for column in inferred_columns] == (
        "string integer decimal decimal date timestamp string string".split()
    )
    assert [column.filled_values for column in inferred_columns] == [
        4,
        4,
        4,
        4,
        2,
        4,
        0,
        4,
    ]


def test_read_delimited_preserves_leading_zeros_with_or_without_type_inference(
    spark, tmp_path
):
    land(tmp_path, DAY_1, ["007"], [TRANSACTIONS_LAYOUT])
    expected_strings = ("007", "450.00", "2024-07-03 09:00:00", "2024-07-30")
    assert tuple(read_delimited(spark, str(tmp_path)).first()) == expected_strings
    inferred_df = read_delimited(spark, str(tmp_path), infer_types=True)
    assert tuple(inferred_df.first()) == ("007", 450.0, datetime(2024, 7, 3, 9), DAY_1)


def test_arrival_calendar_uses_default_day_without_order_files(spark):
    files_df = table(spark, "file_name string", [("cards_status_2024-07-01.csv",)])
    assert to_multiset(build_arrival_calendar(files_df)) == to_multiset(
        [(DEFAULT_FIRST_DAY, False, False, False, False)]
    )


@pytest.mark.parametrize("secret", [None, "a secret made up for this test"])
def test_bridge_table_join_restores_original_rows(
    spark, tmp_path, awkward_folder, secret
):
    transactions_df = read_table(spark, awkward_folder, "card_transactions")
    sharing.pseudonymize(
        transactions_df, f"{tmp_path}/published", f"{tmp_path}/bridge", secret
    )
    published_df, bridge_df = (
        spark.read.parquet(f"{tmp_path}/{n}") for n in ("published", "bridge")
    )
    assert "card_num" not in published_df.columns
    restored_df = published_df.join(bridge_df, published_df.columns[0], "left")
    assert to_multiset(restored_df, *transactions_df.columns) == to_multiset(
        transactions_df
    )


def test_secret_salts_hash_without_leaking_into_query_plan(spark, capsys):
    secret = "hush, made up for this test"
    _, hash_col = sharing.build_card_hash_column(spark, secret)
    hashed_df = spark.range(1).selectExpr("string(id) AS card_num").select(hash_col)
    assert hashed_df.collect() == [(hashlib.sha256(f"{secret}0".encode()).hexdigest(),)]
    hashed_df.explain("extended")
    hashed_df.explain("formatted")
    assert "hush" not in capsys.readouterr().out


def test_sample_keeps_all_rows_for_ten_percent_of_cards(spark, folder):
    population = to_multiset(sql_rows(folder, ROWS_PER_CARD_SQL))
    sample = to_multiset(queries.linked_extract_sample(spark, folder))
    assert sample <= population
    assert (
        abs(len(sample) - len(population) / 10) <= 1.5 * math.sqrt(len(population)) + 1
    )
    assert (
        to_multiset(queries.linked_extract_sample(spark, folder, share=1.0))
        == population
    )


def test_sampling_depends_only_on_card_number_and_seed(spark, sample_folder):
    def get_sampled_cards(extracts, seed):
        return set(
            to_multiset(sharing.sample_cards(extracts, 0.1, seed).statuses, "card_num")
        )

    all_extracts = read_card_tables(spark, sample_folder)
    two_day_extracts = all_extracts.loaded_between(DAY_1, DAY_2)
    assert get_sampled_cards(two_day_extracts, 1) == get_sampled_cards(
        all_extracts, 1
    ) & set(to_multiset(two_day_extracts.statuses, "card_num"))
    assert get_sampled_cards(all_extracts, 1) != get_sampled_cards(all_extracts, 2)
