"""File-based tables partitioned by one column, with per-partition overwrites."""

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    pmod,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from martwright.formats import PARQUET, FileFormat
from martwright.locations import Location
from martwright.workspace import Workspace

Key = TypeVar("Key")

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_logger = logging.getLogger(__name__)


def rebalance_for_write(
    df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance rows so a partitioned write produces few files per partition, optionally sorted.

    Unlike ``repartition``, a rebalance splits a partition that is too large for one task.
    """
    rebalanced_df = df.hint("rebalance", *partition_by)
    return (
        rebalanced_df.sortWithinPartitions(*partition_by, *sort_by)
        if sort_by
        else rebalanced_df
    )


def range_partition_and_sort(
    df: DataFrame, sort_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort rows so each file covers its own range, enabling data skipping.

    This costs a sampling pass. The input partition ID breaks ties, so heavily duplicated rows are
    still spread across tasks. By default Spark chooses the number of partitions.
    """
    partition_args = [num_partitions] if num_partitions else []
    salted_df = df.withColumn("_origin", spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(
        *partition_args, *sort_by, "_origin"
    ).drop("_origin")
    return partitioned_df.sortWithinPartitions(*sort_by)


def overwrite_partitions(
    writer: DataFrameWriter, root: Location, tracked_folders: Mapping[Key, Location]
) -> set[Key]:
    """Run a dynamic partition overwrite and return the keys of tracked folders left unwritten.

    Spark does not report which partitions it wrote, but file names are unique to each write, so
    checking one old file per folder shows whether that folder was overwritten.
    """
    old_files = {key: folder.any_entry() for key, folder in tracked_folders.items()}
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(root.path)
    return {key for key, file in old_files.items() if file is None or file.exists()}


class PartitionedFiles:
    """A table with a fixed schema under ``path/column=value/``. Supports one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column: str,
        schema: StructType,
        file_format: FileFormat = PARQUET,
    ):
        self.column = column
        self._root = Location(spark, path)
        self._safety_copies = self._root / "_rewrites"
        self._schema = schema
        self._format = file_format

    def values(self) -> set[str]:
        """Return the values of the existing partition folders as strings."""
        return set(self._folders())

    def folder(self, value: object) -> Location:
        """Return the partition location for a date, number or plain string. It may not exist."""
        return self._root / f"{self.column}={_format_partition_value(value)}"

    def read(self, values: Iterable | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in the others."""
        paths = sorted(folder.path for folder in self._folders(values).values())
        read_format = self._format.reading(basePath=self._root.path)
        return read_format.read(self._root.spark, self._schema, *paths).select(
            *self._schema.names
        )

    def append(self, df: DataFrame) -> None:
        self.recover()
        self._writer(df).mode("append").save(self._root.path)

    def replace(
        self, df: DataFrame, requested_values: Iterable, create_empty: bool = False
    ) -> None:
        """Overwrite the partitions in ``df`` and truncate requested partitions that get no rows.

        Spark skips partitions that receive no rows, so those are overwritten with an empty
        DataFrame. An empty partition that does not exist yet is only created with ``create_empty``.
        """
        self.recover()
        requested_values = set(map(_format_partition_value, requested_values))
        existing_folders = self._folders(requested_values)
        unwritten_values = overwrite_partitions(
            self._writer(df), self._root, existing_folders
        )
        folders_to_truncate = [existing_folders[value] for value in unwritten_values]
        if create_empty:
            folders_to_truncate += map(self.folder, requested_values - self.values())
        for folder in folders_to_truncate:
            self._format.writer(self.read([]).drop(self.column)).mode("overwrite").save(
                folder.path
            )

    def rewrite(
        self, values: Collection, sort_by: Sequence[str], rows_per_file: int
    ) -> None:
        """Compact the given partitions into sorted files, at most twice the minimum file count.

        Spark deletes a partition's old files just before moving the new ones in, so the rows are
        first backed up to a folder that readers ignore, from which ``recover`` can restore them.
        """
        self.recover()
        if not values:
            return
        backup = Workspace(self._root.spark, self._safety_copies.path)
        self.read(values).write.parquet(backup.path("rows"))
        backup_df = PARQUET.read(self._root.spark, self._schema, backup.path("rows"))
        writer = self._format.writer(
            _repartition_by_rows_per_file(
                backup_df, self.column, sort_by, rows_per_file
            )
        )
        partitioned_writer = writer.option(
            "maxRecordsPerFile", rows_per_file
        ).partitionBy(self.column)
        overwrite_partitions(partitioned_writer, self._root, {})
        backup.discard()

    def recover(self) -> None:
        """Restore rows lost by an interrupted rewrite. Called before every write.

        The backup is marked as recovered but not deleted, as a run only deletes its own folders.
        """
        for backup in (
            self._safety_copies / name for name in self._safety_copies.names()
        ):
            if (backup / "rows").exists() and not (backup / "recovered").exists():
                backup_df = PARQUET.read(
                    self._root.spark, self._schema, (backup / "rows").path
                )
                values = backup_df.select(self.column).distinct().collect()
                existing_df = self.read(value for (value,) in values)
                self._writer(backup_df.exceptAll(existing_df)).mode("append").save(
                    self._root.path
                )
                (backup / "recovered").create_text("")
                _logger.warning(
                    "%s is left from a stopped run and can be removed", backup.path
                )

    def _folders(self, values: Iterable | None = None) -> dict[str, Location]:
        prefix = f"{self.column}="
        names = (name for name in self._root.names() if name.startswith(prefix))
        folders = {
            unquote(name.removeprefix(prefix)): self._root / name for name in names
        }
        selected_values = (
            folders.keys()
            if values is None
            else folders.keys() & set(map(_format_partition_value, values))
        )
        return {value: folders[value] for value in selected_values}

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        rebalanced_df = rebalance_for_write(
            df.select(*self._schema.names), [self.column]
        )
        return self._format.writer(rebalanced_df).partitionBy(self.column)


def _repartition_by_rows_per_file(
    df: DataFrame, column: str, sort_by: Sequence[str], rows_per_file: int
) -> DataFrame:
    """Hash-distribute each partition's rows across one task per required output file."""
    keyed_df = df.withColumn("_partition", struct(column))
    # Small enough to broadcast: one row per partition, and their folders were just listed.
    file_counts_df = keyed_df.groupBy("_partition").agg(
        ceil(count("*") / rows_per_file).alias("_files")
    )
    file_index = pmod(F.hash(spark_partition_id(), *sort_by), "_files")
    assigned_df = keyed_df.join(broadcast(file_counts_df), "_partition").withColumn(
        "_file", file_index
    )
    repartitioned_df = assigned_df.repartition(column, "_file").drop(
        "_partition", "_files", "_file"
    )
    return repartitioned_df.sortWithinPartitions(column, *sort_by)


def _format_partition_value(value: object) -> str:
    return _NULL_PARTITION if value is None else str(value)
