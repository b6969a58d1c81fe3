"""Dispute risk scoring, used to prioritize payment reviews."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, isnotnull, lit, log1p, when

from martwright.functions.dates import seconds_between
from martwright.learning.anomalies import anomaly_scores
from martwright.learning.regression import TraitRegression
from martwright.operators.rows import union_all
from martwright.payments.velocity import recent_activity
from martwright.schemas import DATE, TEXT


def with_risk_features(reviewed_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add anomaly and velocity features to each reviewed payment, using all its user's payments.

    Features are derived only from the payments, never from outcomes, to avoid label leakage.
    """
    rekeyed_df = reviewed_df.withColumn("transaction_id", col("review_id"))
    payments_df = union_all(rekeyed_df, history_df.drop("transaction_id"))
    features_df = reviewed_df.select(
        "review_id", "transaction_id", "payment_ts", "disputed"
    )
    for metrics_df in (anomaly_scores(payments_df), recent_activity(payments_df)):
        review_metrics_df = metrics_df.withColumnRenamed("transaction_id", "review_id")
        features_df = features_df.join(
            review_metrics_df.drop("user_id", "payment_ts"), "review_id", "left"
        )
    return features_df


def score_holdout_reviews(features_df: DataFrame, holdout_start: date) -> DataFrame:
    """Train on labelled payments before ``holdout_start`` and add a ``score`` to the holdout set.

    ``features_df`` should be materialized. Payments with a null timestamp go to the holdout set.
    """
    is_train = coalesce(col("payment_ts").cast(DATE) < holdout_start, lit(False))
    train_df = features_df.where(is_train & isnotnull("disputed"))
    model = TraitRegression.fit(train_df, _build_features(), "disputed", weight=lit(1))
    scored_df = model.score(features_df.where(~is_train))
    return scored_df.select("review_id", "transaction_id", "disputed", "score")


def _build_features() -> dict[str, Column]:
    """Bucketize each feature, so that a single strong signal can raise the score on its own."""
    gap_seconds = seconds_between(col("previous_ts"), col("payment_ts"))
    features = {
        "amount_grade": col("amount_score"),
        "place_grade": 1.5 * col("place_score"),
        "address_grade": 1.5 * col("address_score"),
        "pause_grade": log1p(gap_seconds) - 2,
        "burst_grade": col("hour_count"),
    }
    return {
        name: floor(when(feature > 5, 5).when(feature < 0, 0).otherwise(feature)).cast(
            TEXT
        )
        for name, feature in features.items()
    }
