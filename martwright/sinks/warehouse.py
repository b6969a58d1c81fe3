"""A warehouse table whose daily partitions are each loaded atomically."""

from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, year
from pyspark.sql.types import StructType

from martwright.formats import PARQUET
from martwright.functions.dates import is_in_dates, year_month
from martwright.locations import Location
from martwright.schemas import DATE, INT, schema
from martwright.sinks.catalog import CatalogTable
from martwright.sinks.partitions import rebalance_for_write, overwrite_partitions
from martwright.workspace import Workspace

# Supported partition periods, with functions that derive the value from a Column and from a date.
_PERIODS = {
    "year": (year, lambda day: day.year),
    "year_month": (year_month, lambda day: day.year * 100 + day.month),
}


class DailyTable:
    """A catalog table partitioned by ``periods`` derived from its ``day`` column, then by day.

    A day is published by adding its partition to the catalog once its files are fully written.
    Files from an interrupted run are invisible to readers, and the next run overwrites them.
    """

    def __init__(
        self,
        table: CatalogTable,
        columns: StructType,
        sort_by: Sequence[str],
        day: str = "load_date",
        periods: Sequence[str] = ("year_month",),
    ):
        if columns[day].dataType != DATE or not set(periods) <= _PERIODS.keys():
            raise ValueError(
                f"{day} must be a date, partitioned by {' or '.join(_PERIODS)}"
            )
        self._table = table
        self._columns = columns.toNullable()
        self._sort_by = sort_by
        self._day = day
        self._periods = periods

    def published_days(self) -> set[date]:
        """Return the published days, using only catalog metadata."""
        if not self._table.exists():
            return set()
        return {
            date.fromisoformat(name.rpartition("=")[2])
            for name in self._table.partitions()
        }

    def publish(self, df: DataFrame, days: Iterable[date]) -> list[date]:
        """Load the rows for any unpublished ``days`` and return the days added.

        A day with no rows stays unpublished, so it can be loaded later.
        """
        root = self._create()
        new_days = sorted(set(days) - self.published_days())
        if not new_days:
            return []
        writer = self._writer(df.where(is_in_dates(new_days, self._day)))
        stale_days = overwrite_partitions(
            writer, root, self._day_folders(root, new_days)
        )
        written_days = sorted(self._day_folders(root, new_days).keys() - stale_days)
        self._table.add_partitions(map(self._partition, written_days))
        return written_days

    def replace(self, df: DataFrame) -> None:
        """Overwrite each daily partition present in ``df``, which may be read from this table.

        Each partition points to a complete staged copy of its new rows while its folder is
        rewritten. If the job is interrupted, each day has either all its old or all its new rows.
        """
        root = self._create()
        with ExitStack() as cleanup_stack:
            workspace = cleanup_stack.enter_context(
                Workspace(root.spark, root.path, "_standby")
            )
            staging_root = Location(root.spark, workspace.path("days"))
            self._writer(df).save(staging_root.path)
            staged_df = PARQUET.read(root.spark, self._columns, staging_root.path)
            days = [day for (day,) in staged_df.select(self._day).distinct().collect()]
            if None in days:
                raise ValueError(
                    f"rows with a null {self._day} could never be replaced"
                )
            cleanup_stack.pop_all()

        replaced_days = self.published_days().intersection(days)
        self._serve_from(staging_root, replaced_days)
        overwrite_partitions(self._writer(staged_df), root, {})
        self._serve_from(root, replaced_days)
        self._table.add_partitions(map(self._partition, days))
        workspace.discard()

    def read(self) -> DataFrame:
        """Return the published rows, or an empty DataFrame if the table does not exist."""
        if not self._table.exists():
            return PARQUET.read(self._table.spark, self._columns)
        return self._table.read().select(*self._columns.names)

    def _create(self) -> Location:
        period_types = dict.fromkeys(self._periods, INT)
        self._table.create(
            schema(*self._columns, **period_types), [*period_types, self._day]
        )
        return Location(self._table.spark, self._table.location())

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        period_columns = {
            name: _PERIODS[name][0](col(self._day)) for name in self._periods
        }
        output_df = df.to(self._columns).withColumns(period_columns)
        partition_by = [*period_columns, self._day]
        rebalanced_df = rebalance_for_write(output_df, partition_by, self._sort_by)
        return PARQUET.writer(rebalanced_df).partitionBy(partition_by)

    def _serve_from(self, root: Location, days: Iterable[date]) -> None:
        for day, folder in self._day_folders(root, days).items():
            self._table.locate_partition(self._partition(day), folder.url)

    def _partition(self, day: date) -> dict[str, object]:
        return {name: _PERIODS[name][1](day) for name in self._periods} | {
            self._day: day
        }

    def _day_folders(
        self, root: Location, days: Iterable[date]
    ) -> dict[date, Location]:
        """Return the existing partition folders for ``days``, listing each period only once."""
        folders, listing_cache = {}, {}
        for day in days:
            *period_segments, name = (
                f"{column}={value}" for column, value in self._partition(day).items()
            )
            parent = root / "/".join(period_segments)
            if parent.path not in listing_cache:
                listing_cache[parent.path] = parent.names()
            if name in listing_cache[parent.path]:
                folders[day] = parent / name
        return folders
