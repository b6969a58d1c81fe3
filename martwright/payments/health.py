"""Data quality checks for the payment feed and the change log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, when

from martwright.functions.dates import hour_start, seconds_between
from martwright.operators.ranking import latest_rows
from martwright.operators.rows import union_all
from martwright.operators.timeline import Timeline
from martwright.payments.changes import parse_messages, with_amount_before
from martwright.payments.feed import parse_feed
from martwright.workspace import materialize


def feed_health(
    feed: DataFrame, late_after: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return total and invalid record counts, and the lateness of valid records, per hour received."""
    paid_at = col("payment_ts")
    received_at = col("received_at")
    delay = when(
        isnull("fault") & (paid_at <= received_at),
        seconds_between(paid_at, received_at),
    )
    by_hour = parse_feed(feed).groupBy(hour_start(received_at).alias("received_hour"))
    return by_hour.agg(
        count("*").alias("records"),
        count("fault").alias("invalid_records"),
        count_if(delay > late_after.total_seconds()).alias("late_records"),
        F.max(delay).alias("max_delay_seconds"),
    )


def find_change_gaps(messages: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return changes that are inconsistent with the preceding state, indicating a lost message.

    Each transaction's changes are replayed in order on its snapshot row. The ``finding`` is
    ``inserts_live_row``, ``changes_absent_row``, or ``amount_differs`` if the amount in the
    change's before image differs from what the replica would hold.
    """
    columns = ("transaction_id", "seq", "message_id", "op", "amount", "amount_before")
    parsed = with_amount_before(parse_messages(messages).where("reason IS NULL"))
    changes = materialize(parsed.select(*columns))
    changed_ids = changes.select("transaction_id").distinct()
    # A snapshot row has a null seq and op, so it sorts first and counts as not deleted.
    history = union_all(
        snapshot.select("transaction_id", "amount").join(
            changed_ids, "transaction_id", "semi"
        ),
        latest_rows(changes, ["transaction_id", "seq"], ["message_id"]),
    )
    state_after_change = expr("struct(NOT op <=> 'd' AS live, amount)")
    replayed = Timeline(changes, ["transaction_id"], ["seq"]).annotate(
        history, previous={"held": state_after_change}
    )
    finding = """
        CASE WHEN op = 'c' THEN if(held.live, 'inserts_live_row', NULL)
             WHEN held.live IS NOT TRUE THEN 'changes_absent_row'
             WHEN amount_before IS NOT NULL AND NOT amount_before <=> held.amount
                 THEN 'amount_differs'
        END AS finding
    """
    replica_amount = "if(held.live, held.amount, NULL) AS held_amount"
    return (
        replayed.where("op IS NOT NULL")
        .selectExpr(
            "transaction_id", "seq", "op", "amount_before", replica_amount, finding
        )
        .dropna(subset="finding")
    )
