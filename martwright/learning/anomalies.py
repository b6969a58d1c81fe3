"""Per-user anomaly scoring for payments.

Each payment is compared with the same user's other payments (leave-one-out). The four component
scores are surprisals in nats, with 0 for typical behavior, so they can be summed or interpreted
individually.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    ln,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from martwright.operators.skew import with_group_aggregates

# Prior variance of a user's log amounts, and its weight as a pseudo-count of payments. The prior
# dominates for users with little history.
_PRIOR_VARIANCE = 0.25
_PRIOR_PAYMENT_COUNT = 3
_HOURS_PER_DAYPART = 4

_BEHAVIOR_FEATURES = ("place", "address", "timing")


def anomaly_scores(payments: DataFrame) -> DataFrame:
    """Return one row per payment with four component scores and their sum in ``anomaly_score``.

    A component is 0 if the value or user is null, or if there is no other payment to compare with.
    """
    features_df = payments.selectExpr(
        "transaction_id",
        "user_id",
        "signum(amount) * log1p(abs(amount)) AS size",
        "if(coalesce(country, city) IS NULL, NULL, struct(country, city)) AS place",
        "ip_address AS address",
        f"hour(payment_ts) div {_HOURS_PER_DAYPART} AS timing",
    )
    user_aggs = {
        "sizes": count("size"),
        "size_sum": F.sum("size"),
        "square_sum": F.sum(col("size") ** 2),
    } | {f"{feature}_known": count(feature) for feature in _BEHAVIOR_FEATURES}
    feature_aggs = {
        feature: {f"{feature}_alike": count(feature)} for feature in _BEHAVIOR_FEATURES
    }
    stats_df = with_group_aggregates(features_df, ["user_id"], user_aggs, feature_aggs)

    components = {"amount": _amount_anomaly_score()} | {
        feature: _behavior_anomaly_score(feature) for feature in _BEHAVIOR_FEATURES
    }
    scores = {
        f"{name}_score": zeroifnull(when(isnotnull("user_id"), surprisal))
        for name, surprisal in components.items()
    }
    scored_df = stats_df.withColumns(scores).select(
        "transaction_id", "user_id", *scores
    )
    return scored_df.withColumn("anomaly_score", expr(" + ".join(scores)))


def _amount_anomaly_score() -> Column:
    """Score the log amount against the user's others, using Student's t (4 degrees of freedom)."""
    log_amount = col("size")
    other_count = col("sizes") - 1
    mean = try_divide(col("size_sum") - log_amount, other_count)
    sum_sq_dev = greatest(
        col("square_sum") - log_amount**2 - other_count * mean**2, lit(0.0)
    )
    variance = (sum_sq_dev + _PRIOR_PAYMENT_COUNT * _PRIOR_VARIANCE) / (
        other_count + _PRIOR_PAYMENT_COUNT
    )
    return 2.5 * log1p((log_amount - mean) ** 2 / variance / 4)


def _behavior_anomaly_score(feature: str) -> Column:
    """Return the value's negative log frequency among other payments, with add-one smoothing."""
    return ln(try_divide(f"{feature}_known", f"{feature}_alike"))
