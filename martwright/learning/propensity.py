"""Propensity model predicting which card orders lead to a high-spend first transaction."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, datediff, floor, regexp_extract, translate

from martwright.functions.rules import landing_page
from martwright.learning.regression import TraitRegression
from martwright.mart.build import CARD_DAY_KEYS, ORDER_COLUMNS, join_orders_to_cards
from martwright.operators.skew import with_group_aggregates
from martwright.sources.card_extracts import CardExtracts


def build_labelled_orders(extracts: CardExtracts) -> DataFrame:
    """Return the mart's distinct orders, labelled with ``transaction_level``."""
    columns = ("load_date", "card_num", *ORDER_COLUMNS, "transaction_level")
    return join_orders_to_cards(extracts).select(*columns)


def score_holdout_orders(orders_df: DataFrame, holdout_start: date) -> DataFrame:
    """Train on orders before ``holdout_start`` and add a probability ``score`` to the rest.

    ``orders_df`` should be materialized.
    """
    is_train = col("load_date") < holdout_start
    return fit_propensity(orders_df.where(is_train)).score(orders_df.where(~is_train))


def fit_propensity(orders_df: DataFrame) -> TraitRegression:
    """Fit a logistic regression on the order features available before the card is used.

    Orders for the same card and day share a label, so their sample weights sum to one.
    """
    train_df = with_group_aggregates(orders_df, CARD_DAY_KEYS, {"sharers": count("*")})
    return TraitRegression.fit(
        train_df, _build_features(), "transaction_level", 1 / col("sharers")
    )


def _build_features() -> dict[str, Column]:
    page, campaign_source = (
        translate(url_part, ascii_uppercase, ascii_lowercase)
        for url_part in (
            landing_page(),
            regexp_extract("url", r"(?i)[?&]utm_source=([^&#]*)", 1),
        )
    )
    weeks_waited = floor(datediff("load_date", "card_order_dt") / 7).cast("string")
    return {
        "page": page,
        "campaign_source": campaign_source,
        "weeks_waited": weeks_waited,
    }
