"""Row-level DataFrame operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from martwright.schemas import LONG
from martwright.session import shuffle_partitions

_COPIES_PER_CHUNK = 10_000
_SMALL_INPUT_BYTES_PER_CORE = 4 << 20


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a plain column's expression into every filter that uses it, which would
    repeat a parse several times. A generator acts as an optimization barrier.
    """
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(computed)))


def repartition_if_small(df: DataFrame, least_task_bytes: int = 1) -> DataFrame:
    """Repartition an input small enough to be a single split, to parallelize expensive row work.

    Larger inputs already have enough splits and are not shuffled. The partition count is capped
    so that each task gets at least ``least_task_bytes`` of source data.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    source_bytes = sum(
        sources.apply(i).stats().sizeInBytes() for i in range(sources.size())
    )
    num_partitions = min(cores, source_bytes // least_task_bytes)
    is_small = source_bytes < cores * _SMALL_INPUT_BYTES_PER_CORE
    return df.repartition(num_partitions) if is_small and num_partitions > 1 else df


def repeat_rows(df: DataFrame, count_col: str, number: str = "copy_no") -> DataFrame:
    """Repeat each row ``count_col`` times, with a zero-based copy index in the ``number`` column.

    Copies are generated in chunks that are first distributed across the cluster, so a single row
    can expand to any number of copies.
    """
    last_index = col(count_col).cast(LONG) - 1
    chunk_starts = sequence(lit(0), last_index, lit(_COPIES_PER_CHUNK))
    chunks = df.where(last_index >= 0).withColumn("_chunk", explode(chunk_starts))
    # An explicit partition count stops AQE from coalescing the chunks while they are still tiny.
    num_partitions = shuffle_partitions(df.sparkSession)
    repartitioned = chunks.repartition(
        num_partitions, spark_partition_id(), *chunks.columns
    )
    copy_indices = sequence(
        "_chunk", least(col("_chunk") + (_COPIES_PER_CHUNK - 1), last_index)
    )
    return repartitioned.withColumn(number, explode(copy_indices)).drop("_chunk")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result, *others = dfs
    for df in others:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
