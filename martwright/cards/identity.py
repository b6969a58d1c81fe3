"""Trace a card across the extracts and group cards by applicant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from martwright.operators.components import group_by_shared_values
from martwright.operators.rows import union_all
from martwright.operators.skew import splittable_join, with_group_aggregates
from martwright.sources.card_extracts import CardExtracts
from martwright.workspace import materialize


def trace_card(extracts: CardExtracts, card_num: str) -> DataFrame:
    """Return all rows for a card number, including orders matching the hashes in its statuses."""
    card_filter = col("card_num") == card_num
    statuses = extracts.statuses.where(card_filter)
    # Materialize so Spark knows this side is small and filters the orders without a shuffle.
    hashes = materialize(statuses.select("card_num_md5").distinct())
    orders = splittable_join(extracts.orders, hashes, ["card_num_md5"], "semi")
    matched = CardExtracts(orders, statuses, extracts.transactions.where(card_filter))
    events = union_all(
        *(
            df.selectExpr(
                "*", f"'{layout.table}' AS entity", f"{layout.time_column} event_time"
            )
            for layout, df in matched.with_layouts()
        )
    )
    return events.select(
        "entity",
        "load_date",
        "file_date",
        "event_time",
        "status",
        "amount",
        "url",
        "cookie",
    )


def group_cards_by_cookie(orders: DataFrame) -> DataFrame:
    """Group ordered cards into connected components linked by shared cookies."""
    card_cookies = orders.select("card_num_md5", "cookie").dropna(subset="card_num_md5")
    edges = materialize(card_cookies.distinct())
    components = group_by_shared_values(edges, "card_num_md5", "cookie")

    # Each cookie belongs to exactly one component, so count it once, under its lowest card hash.
    cookies = (
        edges.dropna()
        .groupBy("cookie")
        .agg(F.min("card_num_md5").alias("card_num_md5"))
    )
    cards = materialize(
        union_all(edges.drop("cookie"), cookies)
        .groupBy("card_num_md5")
        .agg(count("cookie").alias("cookies"))
        .join(components, "card_num_md5", "left")
        .withColumn("component", coalesce("component", "card_num_md5"))
    )
    aggs = {
        "group_id": F.min("card_num_md5"),
        "group_cards": count("*"),
        "group_cookies": F.sum("cookies"),
    }
    return with_group_aggregates(cards, ["component"], aggs).select(
        "card_num_md5", *aggs
    )
