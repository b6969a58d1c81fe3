"""Entry points that run the models on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.learning.anomalies import anomaly_scores
from martwright.learning.disputes import score_holdout_reviews, with_risk_features
from martwright.learning.forecast import forecast_volumes
from martwright.learning.propensity import build_labelled_orders, score_holdout_orders
from martwright.learning.segments import segment_users
from martwright.sources.tables import read_card_tables, read_table
from martwright.workspace import materialize

FIRST_HELD_OUT_DAY = date(2024, 8, 1)


def first_spend_propensity(
    spark: SparkSession, sf_dir: str, holdout_start: date = FIRST_HELD_OUT_DAY
) -> DataFrame:
    """Score holdout orders for a high-spend first transaction, training on earlier orders."""
    orders_df = materialize(build_labelled_orders(read_card_tables(spark, sf_dir)))
    return score_holdout_orders(orders_df, holdout_start)


def payment_user_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster paying users into four segments by frequency, ticket size, voucher use and method."""
    return segment_users(read_table(spark, sf_dir, "payments"))


def run_volume_forecast(
    spark: SparkSession, sf_dir: str, holdout_start: date = FIRST_HELD_OUT_DAY
) -> DataFrame:
    """Return a two-week forecast of each mart's row counts alongside the logged actuals."""
    return forecast_volumes(read_table(spark, sf_dir, "run_log"), holdout_start)


def payment_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every payment for anomalies in amount, location, IP address and time of day."""
    return anomaly_scores(read_table(spark, sf_dir, "payments"))


def payment_dispute_risk(
    spark: SparkSession, sf_dir: str, holdout_start: date = FIRST_HELD_OUT_DAY
) -> DataFrame:
    """Predict dispute probability for holdout reviewed payments, training on earlier ones."""
    tables = (
        read_table(spark, sf_dir, name) for name in ("reviewed_payments", "payments")
    )
    return score_holdout_reviews(
        materialize(with_risk_features(*tables)), holdout_start
    )
