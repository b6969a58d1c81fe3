"""Model tests covering holdout accuracy, data leakage and parity with brute-force references."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from martwright.learning import queries
from martwright.learning.anomalies import anomaly_scores
from martwright.learning.forecast import forecast_volumes
from martwright.learning.propensity import build_labelled_orders, score_holdout_orders
from martwright.learning.queries import FIRST_HELD_OUT_DAY
from martwright.learning.segments import FEATURES, segment_users
from martwright.mart.sql import MART_SQL
from martwright.monitoring.reports import daily_counts
from martwright.schemas import PAYMENTS_SCHEMA, RUN_LOG_SCHEMA
from martwright.sources.tables import read_card_tables, read_table
from martwright.workspace import materialize
from tests.support import assert_matches_sql, to_multiset, sql_rows, table

LATER_REVIEWS_SQL = f"""
    SELECT review_id, transaction_id, disputed
    FROM reviewed_payments
    WHERE payment_ts IS NULL OR payment_ts >= DATE '{FIRST_HELD_OUT_DAY}'
"""

LATER_ORDERS_SQL = f"""
    SELECT DISTINCT load_date, card_num, card_order_dt, url, cookie, transaction_level
    FROM ({MART_SQL})
    WHERE load_date >= DATE '{FIRST_HELD_OUT_DAY}'
"""

USER_FEATURES_SQL = """
    SELECT user_id, ln(count(*)), avg(ln(amount)),
           count(*) FILTER (voucher_code != '') / count(*),
           count(*) FILTER (payment_method = 'online_transfer') / count(*)
    FROM payments
    WHERE user_id IS NOT NULL AND amount > 0
    GROUP BY user_id
"""


def roc_auc(scores, is_positive) -> float:
    ranks = scores.rank()[is_positive]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(scores) - len(ranks))


def test_dispute_risk_scores_all_holdout_reviews_and_ranks_disputes_higher(
    spark, folder
):
    scored_df = queries.payment_dispute_risk(spark, folder)
    assert_matches_sql(scored_df.drop("score"), folder, LATER_REVIEWS_SQL)
    labelled_pdf = scored_df.dropna(subset="disputed").toPandas()
    assert labelled_pdf.score.between(0, 1).all()
    if len(labelled_pdf) >= 500:
        assert roc_auc(labelled_pdf.score, labelled_pdf.disputed) >= 0.75
        assert abs(labelled_pdf.score.mean() - labelled_pdf.disputed.mean()) <= 0.03


def test_propensity_scores_all_holdout_orders(spark, folder):
    scored_df = queries.first_spend_propensity(spark, folder)
    assert_matches_sql(scored_df.drop("score"), folder, LATER_ORDERS_SQL)
    assert all(0 <= score <= 1 for (score,) in to_multiset(scored_df, "score"))


def test_propensity_meets_holdout_auc_and_calibration_thresholds(spark, sample_folder):
    scored_pdf = queries.first_spend_propensity(spark, sample_folder).toPandas()
    labels = scored_pdf.transaction_level
    assert len(scored_pdf) >= 500 and roc_auc(scored_pdf.score, labels) >= 0.65
    assert abs(scored_pdf.score.mean() - labels.mean()) <= 0.08


def test_propensity_is_robust_to_hot_card_skew(spark, sample_folder):
    orders_df = materialize(
        build_labelled_orders(read_card_tables(spark, sample_folder))
    )
    train_sample_df = orders_df.where(col("load_date") < FIRST_HELD_OUT_DAY).where(
        "hash(card_num) % 2 = 0"
    )
    hot_card_df = train_sample_df.withColumns(
        {"card_num": lit("hot"), "transaction_level": lit(True)}
    )
    baseline_mean, skewed_mean = (
        fmean(
            row.score for row in score_holdout_orders(df, FIRST_HELD_OUT_DAY).collect()
        )
        for df in (orders_df, orders_df.unionByName(hot_card_df))
    )
    assert abs(skewed_mean - baseline_mean) < 0.03


def test_holdout_labels_do_not_leak_into_scores(spark, sample_folder):
    orders_df = materialize(
        build_labelled_orders(read_card_tables(spark, sample_folder))
    )
    is_holdout = col("load_date") >= FIRST_HELD_OUT_DAY
    flipped_df = orders_df.withColumn(
        "transaction_level", col("transaction_level") != is_holdout
    )
    baseline_scores, flipped_scores = (
        sorted(
            row.score for row in score_holdout_orders(df, FIRST_HELD_OUT_DAY).collect()
        )
        for df in (orders_df, flipped_df)
    )
    assert baseline_scores == pytest.approx(flipped_scores)


def test_model_trained_on_single_class_predicts_that_class(spark, awkward_folder):
    orders_df = build_labelled_orders(read_card_tables(spark, awkward_folder))
    all_negative_df = orders_df.withColumn("transaction_level", lit(False))
    assert set(
        to_multiset(score_holdout_orders(all_negative_df, FIRST_HELD_OUT_DAY), "score")
    ) == {(0.0,)}


def test_every_paying_user_has_features_and_segment(spark, folder):
    expected = {
        user_id: features for user_id, *features in sql_rows(folder, USER_FEATURES_SQL)
    }
    users = queries.payment_user_segments(spark, folder).collect()
    assert sorted(row.user_id for row in users) == sorted(expected)
    for user_id, *features, segment in users:
        assert features == pytest.approx(expected[user_id]) and segment in range(4)


def test_segments_meet_explained_variance_threshold(spark, sample_folder):
    users_pdf = queries.payment_user_segments(spark, sample_folder).toPandas()
    features = users_pdf[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(users_pdf.segment).transform("mean")
    assert set(users_pdf.segment) == {0, 1, 2, 3}
    assert np.square(residuals.values).sum() <= 0.55 * np.square(scaled.values).sum()


def test_identical_users_share_a_segment(spark):
    payments_df = table(
        spark,
        PAYMENTS_SCHEMA,
        [{"user_id": str(n), "amount": Decimal(7)} for n in range(9)],
    )
    assert len(to_multiset(segment_users(payments_df), "segment")) == 1


def test_forecasts_halve_mean_baseline_error_on_holdout(spark, sample_folder):
    history = defaultdict(list)
    counts = daily_counts(read_table(spark, sample_folder, "run_log")).collect()
    for mart, day, row_count in counts:
        if day < FIRST_HELD_OUT_DAY:
            history[mart].append(row_count)
    forecasts = queries.run_volume_forecast(spark, sample_folder).collect()

    actual_counts = {(mart, day): row_count for mart, day, row_count in counts}
    horizon = [FIRST_HELD_OUT_DAY + timedelta(days=n) for n in range(14)]
    expected_keys = [
        (mart, day) for mart in history if len(history[mart]) >= 28 for day in horizon
    ]
    assert to_multiset(row[:3] for row in forecasts) == to_multiset(
        (*key, actual_counts.get(key)) for key in expected_keys
    )

    eval_rows = [row for row in forecasts if row.actual_rows]
    forecast_error = median(
        abs(row.forecast_rows / row.actual_rows - 1) for row in eval_rows
    )
    baseline_error = median(
        abs(fmean(history[row.datamart_name]) / row.actual_rows - 1)
        for row in eval_rows
    )
    assert len(eval_rows) >= 100 and forecast_error <= baseline_error / 2


def test_forecasts_ignore_failed_runs_and_holdout_data(spark):
    def compute_true_count(day):
        return (500 if day.weekday() > 4 else 1000) * 1.01 ** (
            day - FIRST_HELD_OUT_DAY
        ).days

    days = [FIRST_HELD_OUT_DAY + timedelta(days=n) for n in range(-70, 14)]
    corrupted_counts = {days[3]: 0, days[40]: 10**12, days[69]: -5} | dict.fromkeys(
        days[70:], 1
    )
    run_log = [
        ("mart", d, corrupted_counts.get(d, int(compute_true_count(d))), datetime.min)
        for d in days
    ]
    forecasts = forecast_volumes(
        table(spark, RUN_LOG_SCHEMA, run_log), FIRST_HELD_OUT_DAY
    ).collect()
    assert len(forecasts) == 14
    for row in forecasts:
        assert row.forecast_rows == pytest.approx(
            compute_true_count(row.load_date), rel=0.02
        )


def test_forecasts_stay_finite_on_edge_case_counts(spark, awkward_folder):
    forecasts = queries.run_volume_forecast(spark, awkward_folder).collect()
    assert forecasts and all(0 <= row.forecast_rows < math.inf for row in forecasts)


def test_anomaly_scores_match_brute_force_leave_one_out(spark, folder):
    payments = read_table(spark, folder, "payments").collect()
    payments_by_user = defaultdict(list)
    for payment in payments:
        payments_by_user[payment.user_id].append(payment)

    def get_signed_log_amount(p):
        return (
            None
            if p.amount is None
            else math.copysign(math.log1p(abs(p.amount)), p.amount)
        )

    def get_location(p):
        return None if p.country is None and p.city is None else (p.country, p.city)

    def score_amount(value, peer_values):
        variance = (sum((x - fmean(peer_values)) ** 2 for x in peer_values) + 0.75) / (
            len(peer_values) + 3
        )
        return 2.5 * math.log1p((value - fmean(peer_values)) ** 2 / variance / 4)

    def score_category(value, peer_values):
        return -math.log((peer_values.count(value) + 1) / (len(peer_values) + 1))

    components = [
        (get_signed_log_amount, score_amount),
        (get_location, score_category),
        (lambda p: p.ip_address, score_category),
        (lambda p: p.payment_ts and p.payment_ts.hour // 4, score_category),
    ]

    def score_component(payment, feature_fn, score_fn):
        peers = [
            p
            for p in payments_by_user[payment.user_id]
            if p is not payment and p.user_id is not None
        ]
        peer_values = [feature_fn(p) for p in peers if feature_fn(p) is not None]
        return (
            score_fn(feature_fn(payment), peer_values)
            if peer_values and feature_fn(payment) is not None
            else 0
        )

    scored_rows = queries.payment_anomaly_scores(spark, folder).collect()
    scores = {row.transaction_id: row[2:] for row in scored_rows}
    assert len(scored_rows) == len(payments)
    for payment in payments:
        expected = [score_component(payment, *component) for component in components]
        assert scores[payment.transaction_id] == pytest.approx(
            [*expected, sum(expected)], abs=1e-6
        )


def test_outlier_on_all_features_has_highest_anomaly_score(spark):
    morning = datetime(2024, 7, 1, 9)
    baseline_fields = {
        "user_id": "u",
        "city": "home",
        "ip_address": "own",
        "payment_ts": morning,
    }
    rows = [
        baseline_fields | {"transaction_id": str(n), "amount": Decimal(20 + n)}
        for n in range(12)
    ]
    outlier_fields = {
        "city": "away",
        "ip_address": "new",
        "payment_ts": datetime(2024, 7, 2, 3),
    }
    rows.append(
        baseline_fields
        | outlier_fields
        | {"transaction_id": "odd", "amount": Decimal(5_000)}
    )
    scores_df = anomaly_scores(table(spark, PAYMENTS_SCHEMA, rows)).orderBy(
        desc("anomaly_score")
    )
    first, second = scores_df.take(2)
    assert (
        first.transaction_id == "odd"
        and first.anomaly_score > 10 * second.anomaly_score
    )
