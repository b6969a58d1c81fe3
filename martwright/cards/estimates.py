"""Approximate aggregations that scan the input once and shuffle only small, mergeable sketches."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    last_day,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from martwright.operators.rows import union_all
from martwright.schemas import DATE, LONG, MONEY, schema
from martwright.sinks.merge_table import MergeTable

# 2**14 registers give a standard error of 0.8% in at most 16 kB per day.
_LOG2_REGISTERS = 14
# Keeps a quantile's rank error near 0.03%.
_QUANTILE_SKETCH_SIZE = 8192
# Keeps the error in a frequent value's count within 0.03% of the total row count.
_MAX_ITEMS_TRACKED = 10_000
_SKETCHES_PER_MERGE = 256

_PERIOD_FILTERS = {
    "day_cards": "load_date = report_date",
    "week_cards": "datediff(report_date, load_date) <= 6",
    "month_cards": "report_date <= last_day(load_date)",
}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


class DailyCardSketches:
    """A table with one HyperLogLog sketch of active cards per load date.

    Merging sketches is a set union, so late-arriving and duplicate transactions can be added at
    any time, and any date range can be estimated without rescanning the transactions.
    """

    def __init__(self, spark: SparkSession, path: str):
        sketch_schema = schema(load_date=DATE, sketch=BinaryType())
        self.table = MergeTable(
            spark, path, sketch_schema, ["load_date"], _merge_sketches_by_day
        )

    def add(self, transactions: DataFrame) -> None:
        # Hash the card number first because the sketch ignores empty strings.
        sketch = hll_sketch_agg(xxhash64("card_num"), _LOG2_REGISTERS)
        valid_rows = transactions.dropna(subset=["card_num", "load_date"])
        self.table.merge_reduced(
            valid_rows.groupBy("load_date").agg(sketch.alias("sketch"))
        )

    def cards_between(self, start_date: date, end_date: date) -> int:
        """Estimate the number of distinct cards between two load dates, inclusive."""
        sketches = self.table.read().where(
            col("load_date").between(start_date, end_date)
        )
        return sketches.agg(hll_sketch_estimate(hll_union_agg("sketch"))).first()[0]

    def active_cards(self) -> DataFrame:
        """Estimate daily, trailing seven-day and month-to-date distinct cards per load date."""
        day = col("load_date")
        report_dates = sequence(day, greatest(date_add(day, 6), last_day(day)))
        exploded = self.table.read().withColumn("report_date", explode(report_dates))
        estimates = (
            expr(
                f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE {cond})) AS {name}"
            )
            for name, cond in _PERIOD_FILTERS.items()
        )
        card_counts = exploded.groupBy("report_date").agg(*estimates)
        return card_counts.where("day_cards > 0").withColumnRenamed(
            "report_date", "load_date"
        )


def _merge_sketches_by_day(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("load_date").agg(hll_union_agg("sketch").alias("sketch"))


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of amounts per load date.

    The sketch stores integer cents, so each estimate is exactly one of that day's amounts.
    """
    cents = (col("amount") * 100).cast(LONG)
    sketches = (
        transactions.dropna(subset=["load_date", "amount"])
        .withColumn("lane", _merge_bucket_id())
        .groupBy("load_date", "lane")
        .agg(
            count("*").alias("amount_count"),
            kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("load_date")
        .agg(
            F.sum("amount_count").alias("amount_count"),
            kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(18,0)")
        / 100
        for name, rank in _QUANTILES.items()
    }
    return sketches.withColumns({n: q.cast(MONEY) for n, q in quantiles.items()}).drop(
        "sketch"
    )


def find_frequent_values(
    columns: Mapping[str, DataFrame], support: float = 0.01
) -> DataFrame:
    """Find the frequent values in each named single-column DataFrame.

    A value is frequent if its fraction of the non-null rows is at least ``support``. The applied
    threshold is 75% of ``support`` to allow for the sketch's estimation error.
    """
    threshold = 0.75 * support
    values = union_all(
        *(
            df.toDF("value").withColumn("key_name", lit(name))
            for name, df in columns.items()
        )
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {int(1 / threshold) + 1})")
    return (
        values.dropna()
        .withColumn("lane", _merge_bucket_id())
        .groupBy("key_name", "lane")
        .agg(
            expr(f"approx_top_k_accumulate(value, {_MAX_ITEMS_TRACKED}) AS sketch"),
            count("*").alias("all_rows"),
        )
        .groupBy("key_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED}) AS sketch"),
            F.sum("all_rows").alias("all_rows"),
        )
        .select("key_name", "all_rows", inline(top_k))
        .where(col("count") >= threshold * col("all_rows"))
        .selectExpr("key_name", "item AS key_value", "count AS estimated_rows")
    )


def _merge_bucket_id() -> Column:
    """Bucket partitions for a two-level merge, so no reducer receives a sketch from every task."""
    return floor(spark_partition_id() / _SKETCHES_PER_MERGE)
