"""File layouts of the three daily card extracts and a container for their DataFrames."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from martwright.functions.parsing import DATE_PATTERN
from martwright.operators.rows import union_all
from martwright.schemas import (
    CARD_ORDERS_SCHEMA,
    CARD_STATUSES_SCHEMA,
    CARD_TRANSACTIONS_SCHEMA,
)


@dataclass(frozen=True)
class ExtractLayout:
    """Layout of an extract type. ``entity`` is the file name prefix, ``table`` the table name."""

    entity: str
    table: str
    schema: StructType
    time_column: str
    header: str

    def file_name(self, day: date) -> str:
        return f"{self.entity}_{day.isoformat()}.csv"

    @property
    def cumulative_name(self) -> str:
        return f"{self.entity}.csv"


ORDERS_LAYOUT = ExtractLayout(
    entity="cards",
    table="cards",
    schema=CARD_ORDERS_SCHEMA,
    time_column="card_order_dt",
    header="card_num_md5;card_order_dt;url;cookie;load_date",
)
STATUSES_LAYOUT = ExtractLayout(
    entity="cards_status",
    table="card_status",
    schema=CARD_STATUSES_SCHEMA,
    time_column="status_datetime",
    header="status;datetime;card_num;card_num_md5;load_date",
)
TRANSACTIONS_LAYOUT = ExtractLayout(
    entity="transactions",
    table="card_transactions",
    schema=CARD_TRANSACTIONS_SCHEMA,
    time_column="transaction_datetime",
    header="card_num;amount;transaction_datetime;load_date",
)
LAYOUTS = (ORDERS_LAYOUT, STATUSES_LAYOUT, TRANSACTIONS_LAYOUT)

# Captures the entity and the date. The date's digits distinguish cards_ from cards_status_ files.
FILE_NAME_PATTERN = (
    rf"({'|'.join(layout.entity for layout in LAYOUTS)})_({DATE_PATTERN})\.csv"
)


class CardExtracts(NamedTuple):
    """The order, status and transaction DataFrames.

    Transactions join to statuses on the card number, and statuses join to orders on its hash.
    """

    orders: DataFrame
    statuses: DataFrame
    transactions: DataFrame

    def with_layouts(self) -> Iterator[tuple[ExtractLayout, DataFrame]]:
        return zip(LAYOUTS, self, strict=True)

    def where(self, condition: Column | str) -> "CardExtracts":
        return CardExtracts(*(df.where(condition) for df in self))

    def on_time(self) -> "CardExtracts":
        """Keep rows whose ``file_date`` equals ``load_date``, the only rows a daily run reads."""
        return self.where("file_date = load_date")

    def loaded_between(self, start_date: date, end_date: date) -> "CardExtracts":
        return self.where(col("load_date").between(start_date, end_date))

    def report(self, build_report: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Build a report per table and union the results, with the table name in ``entity``."""
        return union_all(
            *(
                build_report(df).select(lit(layout.table).alias("entity"), "*")
                for layout, df in self.with_layouts()
            )
        )
