"""Compaction of the small files that repeated appends create in a partitioned table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, input_file_name, when

from martwright.sinks.partitions import PartitionedFiles


def file_counts(table: PartitionedFiles) -> DataFrame:
    """Return each partition's number of ``files``, ``row_count`` and ``largest_file`` in rows."""
    row_files_df = table.read().select(table.column, input_file_name().alias("_file"))
    rows_per_file_df = row_files_df.groupBy(table.column, "_file").count()
    return rows_per_file_df.groupBy(table.column).agg(
        count("*").alias("files"),
        F.sum("count").alias("row_count"),
        F.max("count").alias("largest_file"),
    )


def compact(
    table: PartitionedFiles, sort_by: Sequence[str], rows_per_file: int
) -> list:
    """Rewrite fragmented partitions as sorted files and return their partition values.

    A partition is already compact if no file exceeds ``rows_per_file`` and it has a single file
    or, when its rows need several, at most twice the minimum number. Compact partitions are
    skipped, so the operation is idempotent. Rerunning after an interruption completes the job.
    """
    table.recover()
    min_files = ceil(col("row_count") / rows_per_file)
    too_many_files = col("files") > when(min_files == 1, 1).otherwise(2 * min_files)
    fragmented_df = file_counts(table).where(
        too_many_files | (col("largest_file") > rows_per_file)
    )
    partition_values = [
        value for (value,) in fragmented_df.select(table.column).collect()
    ]
    table.rewrite(partition_values, sort_by, rows_per_file)
    return partition_values
