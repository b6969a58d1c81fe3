"""Generate related order, status and transaction extracts for testing the mart.

Card numbers are derived from the load date and row number. A status can therefore reference a
random order from the same day by recomputing that order's card number, which avoids a join.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    make_dt_interval,
    map_from_arrays,
    md5,
    pmod,
    sequence,
    unix_date,
    when,
)

from martwright.functions.dates import date_array_literal
from martwright.functions.draws import UniformSampler, permute_serial
from martwright.functions.rules import ISSUED, NOT_ISSUED, is_issued
from martwright.operators.rows import repeat_rows, with_computed_once
from martwright.schemas import LONG, TIMESTAMP_NTZ
from martwright.sinks.landing import write_dated_extracts
from martwright.sources.card_extracts import LAYOUTS, CardExtracts

# Serial number layout: day (5 digits), ordered flag (1 digit), row number (10 digits).
_DAYS = 10**5
MAX_ROWS_PER_DAY = 10**10


def land_card_extracts(
    spark: SparkSession, rows_per_day: Mapping[date, int], seed: int, landing_dir: str
) -> None:
    """Generate and write the three extracts for each date, overwriting existing ones."""
    extracts = generate_card_extracts(spark, rows_per_day, seed)
    write_dated_extracts(extracts, landing_dir, list(rows_per_day))


def generate_card_extracts(
    spark: SparkSession, rows_per_day: Mapping[date, int], seed: int
) -> CardExtracts:
    """Generate ``rows_per_day`` orders and statuses, plus 1-5 transactions per issued status."""
    if not all(0 <= num_rows <= MAX_ROWS_PER_DAY for num_rows in rows_per_day.values()):
        raise ValueError(f"a day has from 0 to {MAX_ROWS_PER_DAY} rows")
    row_counts = lit(list(rows_per_day.values())).cast("array<bigint>")
    days_df = spark.tvf.explode(
        map_from_arrays(date_array_literal(rows_per_day), row_counts)
    )
    base_df = repeat_rows(
        days_df.toDF("load_date", "day_rows"), "day_rows", number="row_no"
    )
    statuses = _generate_statuses(base_df, seed)
    tables = (
        _generate_orders(base_df, seed),
        statuses,
        _generate_transactions(statuses, seed),
    )
    return CardExtracts(
        *(
            df.selectExpr(*layout.schema.names, "load_date AS file_date")
            for layout, df in zip(LAYOUTS, tables, strict=True)
        )
    )


def _generate_orders(base_df: DataFrame, seed: int) -> DataFrame:
    sampler = UniformSampler(seed, "load_date", "row_no")
    return base_df.withColumns(
        {
            "card_num_md5": md5(
                permute_serial(seed, _serial_number(col("row_no"), ordered=True))
            ),
            "card_order_dt": _days_before_load_date(
                sampler.integer("order age", 1, 30)
            ),
            "url": concat(
                lit("http://example.com/page"), sampler.integer("page", 1, 10)
            ),
            "cookie": concat(
                lit("session_"), sampler.integer("cookie", 100_000, 999_999)
            ),
        }
    )


def _generate_statuses(base_df: DataFrame, seed: int) -> DataFrame:
    """Generate card statuses, about half of which are issued.

    Issued statuses reference orders sampled with replacement. The rest have no matching order.
    """
    sampler = UniformSampler(seed, "load_date", "row_no")
    issued = sampler.chance("issued", 0.5)
    order_serial = _serial_number(
        sampler.integer("order", 0, col("day_rows") - 1), ordered=True
    )
    serial = when(issued, order_serial).otherwise(
        _serial_number(col("row_no"), ordered=False)
    )
    statuses = with_computed_once(
        base_df.withColumn("serial", serial),
        status=when(issued, ISSUED).otherwise(NOT_ISSUED),
        status_datetime=_days_before_load_date(sampler.integer("status age", 1, 10)),
        card_num=permute_serial(seed, col("serial")),
    )
    return statuses.withColumn("card_num_md5", md5("card_num"))


def _generate_transactions(statuses: DataFrame, seed: int) -> DataFrame:
    status_sampler = UniformSampler(seed, "load_date", "row_no")
    delay_minutes = UniformSampler(seed, "load_date", "row_no", "purchase").integer(
        "delay", 1, 30
    )
    delay = make_dt_interval(mins=delay_minutes)
    purchase_numbers = sequence(lit(1), status_sampler.integer("purchases", 1, 5))
    return (
        statuses.where(is_issued())
        .withColumn("amount", status_sampler.money("amount", 1, 500))
        .withColumn("purchase", explode(purchase_numbers))
        .withColumn("transaction_datetime", col("status_datetime") + delay)
    )


def _serial_number(row_no: Column, ordered: bool) -> Column:
    day = pmod(unix_date("load_date"), _DAYS).cast(LONG)
    return (day * 10 + int(ordered)) * MAX_ROWS_PER_DAY + row_no


def _days_before_load_date(days: Column) -> Column:
    return col("load_date").cast(TIMESTAMP_NTZ) - make_dt_interval(days=days)
