"""Business rules shared across jobs."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, substring_index

# Status labels used by the card system: "issued" and "not issued".
ISSUED = "выдана"
NOT_ISSUED = "не выдана"

# A first transaction over this amount sets the mart's transaction_level.
HIGH_SPEND_THRESHOLD = Decimal(300)

CARD_NUMBER_LENGTH = 16

# Payment method values used by the payment system.
PAYMENT_METHODS = ("credit_card", "debit_card", "online_transfer")


def is_issued(status_column: str = "status") -> Column:
    """Check whether the status exactly matches the issued label; never null."""
    return col(status_column).eqNullSafe(ISSUED)


def is_high_spend(
    amount_column: str = "first_amount", threshold: Decimal = HIGH_SPEND_THRESHOLD
) -> Column:
    """Check whether the amount is strictly greater than the threshold; never null."""
    return coalesce(col(amount_column) > threshold, lit(False))


def landing_page() -> Column:
    """Return the order URL without its query string and fragment."""
    return substring_index(substring_index("url", "?", 1), "#", 1)


def used_voucher() -> Column:
    """Check whether a payment has a non-null, non-empty voucher code; never null."""
    return coalesce(col("voucher_code") != "", lit(False))
