"""Data quality checks on how the mart's joins handle ties, duplicates and unmatched rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnull,
    lit,
    min_by,
    when,
)

from martwright.mart.build import CARD_DAY_KEYS, HASH_DAY_KEYS, ORDER_COLUMNS
from martwright.operators.ranking import top_rows
from martwright.operators.rows import repeat_rows
from martwright.operators.skew import (
    salted_join,
    splittable_join,
    with_group_aggregates,
)
from martwright.schemas import MART_SCHEMA
from martwright.sources.card_extracts import CardExtracts


def summarize_first_transactions(transactions: DataFrame) -> DataFrame:
    """Return the earliest timestamp per card and load date, with its row and null-amount counts."""
    keys = [*CARD_DAY_KEYS, "transaction_datetime"]
    counts_by_timestamp = (
        transactions.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("tied_rows"),
            count_if(isnull("amount")).alias("unpriced_rows"),
        )
    )
    return counts_by_timestamp.groupBy(*CARD_DAY_KEYS).agg(
        F.min("transaction_datetime").alias("transaction_datetime"),
        *(
            min_by(c, "transaction_datetime").alias(c)
            for c in ("tied_rows", "unpriced_rows")
        ),
    )


def most_tied_cards(transactions: DataFrame, limit: int = 20) -> DataFrame:
    """Return the cards with the most transactions tied for earliest on each load date."""
    order_by = [desc("tied_rows"), "card_num"]
    ranked = top_rows(
        summarize_first_transactions(transactions), ["load_date"], order_by, limit
    )
    return ranked.selectExpr(
        "load_date", "position", "card_num", "tied_rows AS total_rows"
    )


def mark_first_transactions(transactions: DataFrame) -> DataFrame:
    """Add ``first_datetime`` and ``is_first`` per card and load date. All ties count as first."""
    valid_transactions = transactions.select(
        "load_date", "card_num", "amount", "transaction_datetime"
    ).dropna(subset=list(CARD_DAY_KEYS))
    aggregates = {"first_datetime": F.min("transaction_datetime")}
    is_first = expr("coalesce(transaction_datetime = first_datetime, false)")
    return with_group_aggregates(
        valid_transactions, CARD_DAY_KEYS, aggregates
    ).withColumn("is_first", is_first)


def key_uniqueness(extracts: CardExtracts) -> DataFrame:
    """Count the rows and distinct cards per load date that joining without deduplication yields.

    Each unmatched order counts as one row, and a null card number counts as one distinct value.
    Row counts are computed by multiplying group sizes, so the full join is never materialized.
    """
    order_counts = (
        _drop_null_load_dates(extracts.orders)
        .groupBy(*HASH_DAY_KEYS)
        .agg(count("*").alias("order_rows"))
    )
    first_transactions = _first_transactions_by_hash(extracts)
    counts_by_card = (
        splittable_join(order_counts, first_transactions, HASH_DAY_KEYS, "left")
        .groupBy(*CARD_DAY_KEYS)
        .agg(
            expr(
                "sum(order_rows * coalesce(status_rows * tied_rows, 1)) AS joined_rows"
            )
        )
    )
    return counts_by_card.groupBy("load_date").agg(
        F.sum("joined_rows").alias("total_rows"),
        count("*").alias("distinct_cards"),
        expr("sum(if(card_num IS NULL, 0, joined_rows)) AS matched_rows"),
    )


def orders_without_amount(extracts: CardExtracts) -> DataFrame:
    """Return joined rows with no first amount, including the duplicates plain joins would produce.

    This covers unmatched orders and matched orders whose first transaction has a null amount.
    """
    match_columns = ["card_num", "transaction_datetime", "status"]
    # A hash's matches with non-null amounts collapse into one row with match_rows = 0. That row
    # produces no output but keeps the hash's orders from being reported as unmatched.
    masked_columns = {
        name: when(col("unpriced_rows") > 0, col(name)) for name in match_columns
    }
    matches = (
        _first_transactions_by_hash(extracts, "status")
        .withColumns(masked_columns)
        .groupBy(*HASH_DAY_KEYS, *match_columns)
        .agg(expr("sum(status_rows * unpriced_rows) AS match_rows"))
    )
    joined = salted_join(
        _drop_null_load_dates(extracts.orders), matches, HASH_DAY_KEYS, "left"
    )
    columns = ["load_date", *ORDER_COLUMNS, *match_columns]
    with_counts = joined.selectExpr(*columns, "coalesce(match_rows, 1) AS copies")
    return repeat_rows(with_counts, "copies").select(*columns)


def drop_reasons(extracts: CardExtracts) -> DataFrame:
    """Count cards with transactions by load date and outcome (``in_mart`` or a drop reason)."""
    transaction_counts = (
        extracts.transactions.dropna(subset=list(CARD_DAY_KEYS))
        .groupBy(*CARD_DAY_KEYS)
        .agg(
            count("*").alias("all_rows"),
            count("transaction_datetime").alias("timed_rows"),
        )
    )
    card_hashes = extracts.statuses.select(*CARD_DAY_KEYS, "card_num_md5").distinct()
    orders = (
        extracts.orders.select(*HASH_DAY_KEYS)
        .distinct()
        .withColumn("ordered", lit(True))
    )
    cards_with_status = (
        splittable_join(card_hashes, orders, HASH_DAY_KEYS, "left")
        .groupBy(*CARD_DAY_KEYS)
        .agg(count("ordered").alias("ordered_hashes"))
    )
    outcome = (
        when(col("timed_rows") == 0, "no_time")
        .when(isnull("ordered_hashes"), "no_status")
        .when(col("ordered_hashes") == 0, "no_order")
        .otherwise("in_mart")
    )
    return (
        transaction_counts.join(cards_with_status, list(CARD_DAY_KEYS), "left")
        .groupBy("load_date", outcome.alias("outcome"))
        .agg(
            count("*").alias("card_count"), F.sum("all_rows").alias("transaction_rows")
        )
    )


def diff_mart_versions(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between two versions of the mart."""
    return _count_rows_by_version(published, restated).where(
        "published_copies != restated_copies"
    )


def drift_by_day(lake: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Reconcile the lake and warehouse per day: row counts, extra rows per side and ``drift``.

    A day is ``unpublished`` if it is missing from the warehouse, and ``stale`` if the rows differ.
    """
    lake_count = col("restated_copies")
    warehouse_count = col("published_copies")
    grouped_by_date = _count_rows_by_version(warehouse, lake).groupBy("load_date")
    drift = expr("""
        CASE WHEN warehouse_rows = 0 THEN 'unpublished'
             WHEN lake_only_rows + warehouse_only_rows > 0 THEN 'stale'
             ELSE 'none'
        END
    """)
    return grouped_by_date.agg(
        F.sum(lake_count).alias("lake_rows"),
        F.sum(warehouse_count).alias("warehouse_rows"),
        F.sum(greatest(lake_count - warehouse_count, lit(0))).alias("lake_only_rows"),
        F.sum(greatest(warehouse_count - lake_count, lit(0))).alias(
            "warehouse_only_rows"
        ),
    ).withColumn("drift", drift)


def _count_rows_by_version(published: DataFrame, restated: DataFrame) -> DataFrame:
    combined = published.withColumn("published", lit(True)).unionByName(
        restated.withColumn("published", lit(False))
    )
    return combined.groupBy(*MART_SCHEMA.names).agg(
        count_if("published").alias("published_copies"),
        count_if(~col("published")).alias("restated_copies"),
    )


def _drop_null_load_dates(df: DataFrame) -> DataFrame:
    return df.where("load_date IS NOT NULL")


def _first_transactions_by_hash(
    extracts: CardExtracts, *status_columns: str
) -> DataFrame:
    status_counts = extracts.statuses.groupBy(
        *CARD_DAY_KEYS, "card_num_md5", *status_columns
    ).agg(count("*").alias("status_rows"))
    return splittable_join(
        status_counts,
        summarize_first_transactions(extracts.transactions),
        CARD_DAY_KEYS,
    )
