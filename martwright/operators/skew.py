"""Hot key detection, and joins and aggregations that handle data skew."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from martwright.session import shuffle_partitions
from martwright.workspace import materialize

ROWS_PER_TASK_SETTING = "spark.martwright.groupRowsPerTask"

# A key is hot if its row count exceeds both this minimum and the average shuffle partition size.
_MIN_HOT_KEY_ROWS = 3_000
_SAMPLES_PER_HOT_KEY = 30
# Salted keys are hash-partitioned, so using several salts per partition evens out collisions.
_SALTS_PER_TASK = 8


def rows_per_task(spark: SparkSession, default: float) -> float:
    """Return the configured maximum rows of one group per task, or ``default`` if unset."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, "0")) or default


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's hot keys, with each one's salt bucket count in ``lanes_by_hash``.

    Hot keys are estimated from a sample. The estimate only affects partitioning: every operator
    returns the same result regardless of which keys are classified as hot.
    """

    keys: tuple[str, ...]
    lanes_by_hash: dict[int, int]
    estimated_rows: int

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Scan the key columns once for keys with too many rows for one task.

        The number of keys larger than an average shuffle partition is below the partition count.
        """
        spark = df.sparkSession
        num_partitions = shuffle_partitions(spark)
        min_rows = rows_per_task(spark, _MIN_HOT_KEY_ROWS)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
        key_sizes = dict(
            df.select(xxhash64(*keys).alias("key_hash"))
            .sample(fraction, seed=0)
            .rollup("key_hash")
            .agg((count("*") / fraction).alias("size"))
            .where(col("size") > min_rows)
            .orderBy(desc("size"))
            .take(num_partitions * _SALTS_PER_TASK)
        )
        # The rollup row with a null key holds the size of the whole table.
        threshold = rows_per_task(
            spark, max(min_rows, key_sizes.pop(None, 0) / num_partitions)
        )
        hot_key_sizes = {
            key_hash: size for key_hash, size in key_sizes.items() if size > threshold
        }
        salt_counts = {
            key_hash: min(math.ceil(size / threshold), num_partitions) * _SALTS_PER_TASK
            for key_hash, size in hot_key_sizes.items()
        }
        return cls(tuple(keys), salt_counts, int(sum(hot_key_sizes.values())))

    def __bool__(self) -> bool:
        return bool(self.lanes_by_hash)

    def hold_row(self) -> Column:
        """Return whether a row belongs to a hot key; never null."""
        return F.expr(
            f"{self._key_hash} IN ({', '.join(map(str, self.lanes_by_hash))})"
        )

    def lanes_of_row(self) -> Column:
        """Return the number of salt buckets for a row's key, which is 1 unless the key is hot."""
        entries = ", ".join(
            f"{key_hash}L, {n}" for key_hash, n in self.lanes_by_hash.items()
        )
        return when(
            self.hold_row(), F.expr(f"map({entries})[{self._key_hash}]")
        ).otherwise(1)

    @property
    def _key_hash(self) -> str:
        return "xxhash64(`" + "`, `".join(self.keys) + "`)"


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can split skewed partitions.

    Spark splits a skewed join only if both inputs come directly from a shuffle and no later step
    relies on the join's partitioning. An input that was just aggregated by the join keys prevents
    this. Adding the key hash to the join keys forces a separate shuffle of both inputs.
    """
    return _join_on_salt(left, xxhash64(*keys), right, xxhash64(*keys), keys, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup with few rows per key, salting hot keys to spread them across tasks.

    Only lookup rows for hot keys are replicated, in proportion to the key's size, which adds a
    few rows per shuffle partition. Hot key detection takes an extra scan of ``df``, or of ``like``
    if given, a cheaper table with the same keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted {how} join would repeat unmatched lookup rows")
    hot_keys = HotKeys.find(df if like is None else like, keys)
    if not hot_keys:
        return df.join(lookup, list(keys), how)
    # The partition id separates identical rows, and a retried task computes the same salt.
    row_salt = pmod(F.hash(spark_partition_id(), *df.columns), hot_keys.lanes_of_row())
    all_salts = explode(sequence(lit(0), hot_keys.lanes_of_row() - 1))
    return _join_on_salt(df, row_salt, lookup, all_salts, keys, how)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    subgroups: Mapping[str, Mapping[str, Column]] | None = None,
) -> DataFrame:
    """Add per-key aggregates to every row, as an unordered window would.

    ``subgroups`` maps an additional grouping column to aggregates over the key and that column.
    Nulls are grouped like any other value. Regular keys share one shuffle for all windows. Hot keys
    are aggregated separately and joined back, so their rows are never sent to a single task.
    """
    subgroups = subgroups or {}
    hot_keys = HotKeys.find(df, keys)

    regular_rows = _with_window_aggregates(
        df.where(~hot_keys.hold_row()) if hot_keys else df, keys, aggregates
    )
    for column, subgroup_aggs in subgroups.items():
        regular_rows = _with_window_aggregates(
            regular_rows, [*keys, column], subgroup_aggs
        )
    if not hot_keys:
        return regular_rows

    hot_rows = df.where(hot_keys.hold_row())
    if subgroups:
        joined = _with_subgroup_aggregates(hot_rows, keys, aggregates, subgroups)
        return regular_rows.unionByName(joined)
    # Safe to broadcast: one row per hot key, bounded by the number of shuffle partitions.
    keyed = hot_rows.withColumn("_group", struct(*keys))
    joined = keyed.join(broadcast(_aggregate_by_group(keyed, aggregates)), "_group")
    return regular_rows.unionByName(joined.drop("_group"))


def _with_subgroup_aggregates(
    hot_rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    subgroups: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Explode rows by grouping level, so that one aggregation and join cover all levels."""
    levels = {None: aggregates, **subgroups}
    group_keys = (
        struct(
            lit(level).alias("level"),
            *keys,
            *(
                when(lit(name == level_col), col(name)).alias(name)
                for name in subgroups
            ),
        )
        for level, level_col in enumerate(levels)
    )
    numbered = materialize(hot_rows.withColumn("_row", monotonically_increasing_id()))
    exploded = numbered.withColumn("_group", explode(array(*group_keys)))
    aggregated = _aggregate_by_group(
        exploded,
        {n: v for level_aggs in levels.values() for n, v in level_aggs.items()},
    )
    aggregate_cols = (
        any_value(when(col("_group.level") == level, col(name)), True).alias(name)
        for level, level_aggs in enumerate(levels.values())
        for name in level_aggs
    )
    joined = salted_join(exploded, aggregated, ["_group"])
    return joined.groupBy(numbered.columns).agg(*aggregate_cols).drop("_row")


def _join_on_salt(
    left: DataFrame,
    left_salt: Column,
    right: DataFrame,
    right_salt: Column,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    right = right.withColumn("_lane", right_salt)
    return (
        left.withColumn("_lane", left_salt)
        .join(right, ["_lane", *keys], how)
        .drop("_lane")
    )


def _with_window_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    window = Window.partitionBy(*keys)
    return df.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )


def _aggregate_by_group(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    return df.groupBy("_group").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
