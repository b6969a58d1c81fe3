"""Tests for reading the mart's source extracts from the landing folder."""

from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from martwright.extracts.ingest import load_mart_from_lines
from martwright.sources.card_extracts import LAYOUTS, ORDERS_LAYOUT
from martwright.sources.landing import LandingFolder
from tests.card_rows import DAY_1, DAY_2, extract_lines, land
from tests.support import to_multiset, table

NOON = datetime(2024, 8, 2, 12)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def landed(spark, inbox):
    """Return a LandingFolder factory, so each call gets a fresh file listing."""
    return partial(LandingFolder, spark, str(inbox))


def test_accepts_crlf_line_endings_but_rejects_mismatched_header(inbox, landed):
    land(inbox, DAY_1, ["01"])
    file = inbox / ORDERS_LAYOUT.file_name(DAY_1)
    file.write_bytes(file.read_bytes().replace(b"\n", b"\r\n"))
    assert to_multiset(landed().read([DAY_1]).orders, "url") == to_multiset([("page",)])
    file.write_bytes(file.read_bytes().replace(b"url;cookie", b"cookie;url"))
    with pytest.raises(Exception, match="header does not conform"):
        landed().read([DAY_1]).orders.collect()


def test_drops_rows_with_mismatched_dates_or_malformed_amounts(inbox, landed):
    land(inbox, DAY_2, ["01"], amount="12,50")
    for layout in LAYOUTS:
        with (inbox / layout.file_name(DAY_2)).open("a", encoding="utf-8") as file:
            file.write(
                f"{layout.header}\n\n{extract_lines(DAY_1, '02')[layout.entity]}\n"
            )
    transactions = landed().read([DAY_1, DAY_2]).transactions
    assert transactions.isEmpty()
    assert to_multiset(
        landed().read([DAY_1, DAY_2]).statuses, "card_num"
    ) == to_multiset([("01",)])
