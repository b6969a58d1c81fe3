"""The monitoring table: the run log deduplicated by mart, load date and row count."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, octet_length, when

from martwright.locations import allows_unicode_names
from martwright.monitoring.run_log import RunLog
from martwright.sinks.catalog import CatalogTable
from martwright.sinks.partitions import range_partition_and_sort

RUN_KEY = ("datamart_name", "load_date", "total_rows")

# Escaping can triple a name's length, and directory names are limited to 255 bytes.
_MAX_NAME_BYTES = 80
_LOG_BYTES_PER_RANGE = 256 * 2**20

# Rows whose mart name is not a valid partition value go to the null partition, with the name
# stored in unfit_name. The view restores it, and both branches still support partition pruning.
_VIEW_SQL = """
    SELECT datamart_name, load_date, total_rows, created_at
    FROM {table} WHERE datamart_name IS NOT NULL
    UNION ALL
    SELECT unfit_name, load_date, total_rows, created_at
    FROM {table} WHERE datamart_name IS NULL
"""


def deduplicate_runs(log: DataFrame) -> DataFrame:
    """Keep the latest run per mart, load date and row count. Reruns with other counts remain."""
    return log.groupBy(*RUN_KEY).agg(F.max("created_at").alias("created_at"))


def refresh_monitoring_table(log: RunLog, target: CatalogTable) -> None:
    """Rebuild the whole table from the log; if that fails, the old table stays readable."""
    is_invalid = _is_invalid_partition_name(target.spark)
    mart_name = col("datamart_name")
    runs = deduplicate_runs(log.read()).withColumns(
        {
            "unfit_name": when(is_invalid, mart_name),
            "datamart_name": when(~is_invalid, mart_name),
        }
    )
    # Range partitioning spreads small table partitions across cores and splits large ones by time.
    parallelism = runs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(log.size() / _LOG_BYTES_PER_RANGE))
    partitioned = range_partition_and_sort(
        runs, ["datamart_name", "created_at"], num_partitions
    )
    target.rebuild(partitioned, partition_by=["datamart_name"], view=_VIEW_SQL)


def _is_invalid_partition_name(spark: SparkSession) -> Column:
    mart_name = col("datamart_name")
    byte_length = octet_length("datamart_name")
    reads_as_null = mart_name.isin("", "__HIVE_DEFAULT_PARTITION__")
    is_invalid = reads_as_null | (byte_length > _MAX_NAME_BYTES)
    return (
        is_invalid
        if allows_unicode_names(spark)
        else is_invalid | (byte_length > length(mart_name))
    )
