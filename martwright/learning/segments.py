"""Segmentation of paying users by frequency, ticket size, voucher use and payment method."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    ln,
    stddev_pop,
    struct,
)

from martwright.functions.rules import used_voucher
from martwright.workspace import materialize

FEATURES = ("log_count", "mean_log_amount", "voucher_share", "transfer_share")

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_ZERO_SPREAD_TOLERANCE = 1e-12


def build_user_features(payments_df: DataFrame) -> DataFrame:
    """Compute the four features for each user from their payments with a positive amount."""
    payment_count = count("*")
    is_transfer = col("payment_method") == "online_transfer"
    return (
        payments_df.where("user_id IS NOT NULL AND amount > 0")
        .groupBy("user_id")
        .agg(
            ln(payment_count).alias("log_count"),
            avg(ln("amount")).alias("mean_log_amount"),
            (count_if(used_voucher()) / payment_count).alias("voucher_share"),
            (count_if(is_transfer) / payment_count).alias("transfer_share"),
        )
    )


def segment_users(
    payments_df: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each user's features and ``segment``, assigned by k-means on standardized features."""
    users_df = materialize(build_user_features(payments_df))
    stat_exprs = (struct(avg(name), stddev_pop(name)) for name in FEATURES)
    user_count, *feature_stats = users_df.agg(count("*"), *stat_exprs).first()
    if not user_count:
        return users_df.withColumn("segment", lit(0))

    scaled_features = (
        (col(name) - mean) / stddev if stddev > _ZERO_SPREAD_TOLERANCE else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
    )
    features_df = users_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, tol=0.01, maxIter=30, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
