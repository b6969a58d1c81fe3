"""Prepare extracts for sharing: pseudonymization and referentially consistent sampling."""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, isnotnull, md5, sha2, zeroifnull

from martwright.functions.draws import UniformSampler
from martwright.operators.rows import union_all
from martwright.operators.skew import salted_join, splittable_join
from martwright.sources.card_extracts import CardExtracts
from martwright.workspace import run_concurrently


def pseudonymize(
    df: DataFrame, published_path: str, bridge_path: str, secret: str | None = None
) -> None:
    """Write the rows with ``card_num`` replaced by its hash, and the mapping to a bridge table.

    The default is the unsalted MD5 that the order extract uses, so it remains a valid join key.
    This is not anonymization, since card numbers can be brute-forced. With a ``secret``, the hash
    is a salted SHA-256 named ``card_num_sha256``.
    """
    hash_column, hash_expr = build_card_hash_column(df.sparkSession, secret)
    other_columns = [column for column in df.columns if column != "card_num"]
    published_df = df.select(hash_expr.alias(hash_column), *other_columns)
    bridge_df = (
        df.select("card_num").dropna().distinct().withColumn(hash_column, hash_expr)
    )
    # Write the bridge table first so that every published hash can be looked up.
    bridge_df.write.mode("overwrite").parquet(bridge_path)
    published_df.write.mode("overwrite").parquet(published_path)


def build_card_hash_column(
    spark: SparkSession, secret: str | None
) -> tuple[str, Column]:
    """Return the name and expression of the hash column that replaces ``card_num``."""
    if secret is None:
        return "card_num_md5", md5("card_num")
    # Pass the secret as data rather than a literal to keep it out of query plans and event logs.
    salt = spark.createDataFrame(pa.table({"salt": [secret]})).scalar()
    return "card_num_sha256", sha2(concat(salt, "card_num"), 256)


def sample_cards(extracts: CardExtracts, fraction: float, seed: int) -> CardExtracts:
    """Return all rows for a fraction of cards, sampled deterministically by card number and seed."""
    is_sampled = isnotnull("card_num") & UniformSampler(seed, "card_num").chance(
        "sample", fraction
    )
    statuses = extracts.statuses.where(is_sampled)
    hashes = statuses.select("card_num_md5").distinct()
    orders = salted_join(extracts.orders, hashes, ["card_num_md5"], "left_semi")
    return CardExtracts(
        orders.select(*extracts.orders.columns),
        statuses,
        extracts.transactions.where(is_sampled),
    )


def write_card_tables(extracts: CardExtracts, folder: str) -> None:
    """Write the extracts as a folder of source tables that any card query can read."""
    write_tasks = (
        partial(df.write.mode("overwrite").parquet, f"{folder}/{layout.table}.parquet")
        for layout, df in extracts.with_layouts()
    )
    run_concurrently(extracts.orders.sparkSession, *write_tasks)


def count_rows_per_card(extracts: CardExtracts) -> DataFrame:
    """Count status, transaction and order rows per card number, joining orders on the card hash."""
    status_counts = extracts.statuses.groupBy("card_num", "card_num_md5").agg(
        count("*").alias("status_rows")
    )
    order_counts = extracts.orders.groupBy("card_num_md5").agg(
        count("*").alias("order_rows")
    )
    partial_counts = union_all(
        splittable_join(status_counts, order_counts, ["card_num_md5"], "left"),
        extracts.transactions.selectExpr("card_num", "1L AS transaction_rows"),
    )
    count_columns = ("status_rows", "transaction_rows", "order_rows")
    return partial_counts.groupBy("card_num").agg(
        *(zeroifnull(F.sum(c)).alias(c) for c in count_columns)
    )
