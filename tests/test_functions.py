import csv
import io
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, Context, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.functions import dates, parsing
from martwright.functions.draws import UniformSampler, permute_serial
from tests.support import to_multiset, table

fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)
rounding_boundary_strategy = st.from_regex(
    r"-?[0-9]{1,18}(\.[0-9]{1,2}50{0,25}[0-9]?)?", fullmatch=True
)


def apply_to_texts(spark, column_fn, texts):
    df = table(spark, "text string", [(text,) for text in texts])
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-09 ",
        "2024-02-09\n",
        "0000-01-01",
        "",
        None,
    ]
    assert apply_to_texts(spark, parsing.parse_date, ["2024-02-29"]) == [
        date(2024, 2, 29)
    ]
    assert set(apply_to_texts(spark, parsing.parse_date, invalid_dates)) == {None}


def test_parse_time_accepts_fractional_seconds_only_when_enabled(spark):
    texts = ["2024-03-10 02:30:00", "2024-03-10 02:30:00.25", "2024-03-10 02:30:60"]
    whole_second_ts = datetime(2024, 3, 10, 2, 30)
    fractional_ts = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    assert apply_to_texts(spark, parsing.parse_time, texts) == [
        whole_second_ts,
        None,
        None,
    ]
    assert apply_to_texts(spark, lambda col: parsing.parse_time(col, True), texts) == [
        whole_second_ts,
        fractional_ts,
        None,
    ]


@fast_settings
@given(st.lists(rounding_boundary_strategy, min_size=30))
def test_parse_money_matches_decimal_half_even_rounding(spark, texts):
    texts = [
        *texts,
        "0.005" + "0" * 30 + "1",
        "9999999999999999.995",
        "9999999999999999.994",
    ]
    decimal_context = Context(prec=80, rounding=ROUND_HALF_EVEN)
    rounded_amounts = [
        decimal_context.quantize(Decimal(text), Decimal("0.01")) for text in texts
    ]
    expected = [amount if abs(amount) < 10**16 else None for amount in rounded_amounts]
    assert apply_to_texts(spark, parsing.parse_money, texts) == expected


def test_parse_money_requires_plain_decimal_format(spark):
    texts = ["12,50", "1 200.5", "+1", ".5", "5.", "1e3", "NaN", "٣", " 1", ""]
    assert set(apply_to_texts(spark, parsing.parse_money, texts)) == {None}


@fast_settings
@given(
    st.lists(
        st.lists(st.text(';" aя\\', max_size=5), min_size=2, max_size=5), min_size=30
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    records = [*records, ['"' * 20_000, "x;" * 20_000]]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows(records)
    assert (
        apply_to_texts(spark, parsing.split_fields, buffer.getvalue().splitlines())
        == records
    )


def test_date_arithmetic_ignores_session_dst_transition(spark):
    timestamp = dates.time_literal(datetime(2024, 3, 10, 2, 59, 59, 999_999))
    midnight = dates.time_literal(datetime(2024, 3, 10))
    result_df = spark.range(1).select(
        dates.hour_start(timestamp),
        dates.week_start(timestamp),
        dates.year_month(timestamp),
        dates.seconds_between(midnight, timestamp),
    )
    assert tuple(result_df.first()) == (
        datetime(2024, 3, 10, 2),
        date(2024, 3, 4),
        202403,
        10_799,
    )


def test_uniform_sampler_has_inclusive_bounds_and_is_partition_independent(spark):
    def sample_integers(num_partitions):
        df = spark.range(0, 500, numPartitions=num_partitions)
        return to_multiset(
            df.select("id", UniformSampler(3, "id").integer("tag", 1, 5))
        )

    assert sample_integers(1) == sample_integers(7)
    assert {value for _, value in sample_integers(1)} == {1, 2, 3, 4, 5}


def test_permute_serial_has_no_collisions(spark):
    serials_df = spark.range(10**16 - 100_000, 10**16).union(
        spark.range(0, 10**13, 10**8)
    )
    permuted_df = serials_df.select(permute_serial(1, F.col("id")).alias("number"))
    assert permuted_df.where("number RLIKE '^[0-9]{16}$'").distinct().count() == 200_000
