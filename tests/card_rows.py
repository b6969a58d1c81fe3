"""Test helpers for building small card extracts and mart rows. All card numbers are synthetic."""

from datetime import date, datetime
from pathlib import Path

from martwright.functions.rules import ISSUED
from martwright.sources.card_extracts import (
    LAYOUTS,
    ORDERS_LAYOUT,
    STATUSES_LAYOUT,
    TRANSACTIONS_LAYOUT,
)
from tests.awkward_data import md5

DAY_1 = date(2024, 7, 30)
DAY_2 = date(2024, 7, 31)
DAY_3 = date(2024, 8, 1)
ORDERED_AT = datetime(2024, 7, 1, 9)


def extract_lines(day: date, card: str, amount: str = "450.00") -> dict:
    """Return the extract lines, keyed by entity, needed for one card to appear in a day's mart."""
    return {
        ORDERS_LAYOUT.entity: f"{md5(card)};{ORDERED_AT};page;cookie;{day}",
        STATUSES_LAYOUT.entity: f"{ISSUED};2024-07-02 09:00:00;{card};{md5(card)};{day}",
        TRANSACTIONS_LAYOUT.entity: f"{card};{amount};2024-07-03 09:00:00;{day}",
    }


def land(
    landing_dir: Path, day: date, cards: list[str], layouts=LAYOUTS, amount="450.00"
) -> None:
    """Write a day's extracts to the landing directory as plain text files."""
    landing_dir.mkdir(exist_ok=True)
    for layout in layouts:
        lines = [
            layout.header,
            *(extract_lines(day, c, amount)[layout.entity] for c in cards),
        ]
        (landing_dir / layout.file_name(day)).write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )


def mart_row(
    day: date, card: str, is_high_value: bool = True, ordered_at: datetime = ORDERED_AT
) -> tuple:
    return ordered_at, card, "cookie", "page", is_high_value, True, day
