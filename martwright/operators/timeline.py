"""Ordered windows and as-of joins that split hot keys across tasks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    collect_set,
    explode,
    expr,
    from_json,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from martwright.functions.dates import interval_since_epoch
from martwright.operators.rows import union_all
from martwright.operators.skew import HotKeys

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class _ScanSpec:
    """Names of the columns to replace with their previous value, next value or running sum."""

    previous: Sequence[str]
    following: Sequence[str]
    running: Sequence[str]

    def over(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns(
            {
                name: last(name, ignorenulls=True).over(preceding_window)
                for name in self.previous
            }
            | {
                name: expr(f"lead(`{name}`) IGNORE NULLS").over(window)
                for name in self.following
            }
            | {name: F.sum(name).over(running_window) for name in self.running}
        )

    def summaries(self, sort_key: Column) -> list[Column]:
        """Return aggregates for a slice's contribution to the window values of other slices."""

        def sort_key_if_not_null(name: str) -> Column:
            return when(isnotnull(name), sort_key)

        return [
            *(
                max_by(name, sort_key_if_not_null(name)).alias(name)
                for name in self.previous
            ),
            *(
                min_by(name, sort_key_if_not_null(name)).alias(name)
                for name in self.following
            ),
            *(F.sum(name).alias(name) for name in self.running),
        ]


class Timeline:
    """Per-key window functions, with hot keys range-partitioned into consecutive slices.

    Regular keys use a plain window. A hot key's slices are processed independently. Each slice gets
    a boundary row at either end that summarizes all preceding or following rows. Boundary rows are
    computed by running the same window over one summary row per slice.

    ``like`` is only used to find the hot keys and split points. It may be the cheaper materialized
    table from which the rows to annotate are derived.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self._hot = HotKeys.find(like, keys)
        self._cuts = self._sample_cuts(like) if self._hot else []

    def annotate(
        self,
        df: DataFrame,
        *,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
        running: Mapping[str, Column] | None = None,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add window columns, partitioned by the keys and any ``within`` columns.

        ``previous`` and ``following`` give the nearest non-null value before or after the row,
        and ``running`` gives the cumulative sum including the row. The order of rows that tie
        on the ordering columns is unspecified.
        """
        previous = previous or {}
        following = following or {}
        running = running or {}
        values = {**previous, **following, **running}
        scan = _ScanSpec(list(previous), list(following), list(running))
        keys = [*self._keys, *within]
        df = df.withColumns(values)
        if not self._cuts:
            return scan.over(df, keys, self._order)

        sliced = df.withColumns({"_slice": self._slice_number(df), "_edge": lit(0)})
        has_value = array_contains(array(*map(isnotnull, values)), True)
        boundary_rows = self._slice_edges(
            sliced.where(has_value & self._hot.hold_row()), keys, scan
        )
        windowed = scan.over(
            union_all(sliced, boundary_rows), [*keys, "_slice"], ["_edge", *self._order]
        )
        return windowed.where("_edge = 0").drop("_slice", "_edge")

    def _sample_cuts(self, df: DataFrame) -> list[str]:
        """Sample about one split point per salt bucket from the hot rows, sorted and JSON-encoded.

        Salt bucket counts scale with the shuffle partition count, which also bounds the sample.
        """
        target_count = sum(self._hot.lanes_by_hash.values())
        fraction = min(1.0, target_count / self._hot.estimated_rows)
        sampled = df.where(self._hot.hold_row()).sample(fraction, seed=0)
        split_points = sort_array(collect_set(struct(*self._order)))
        return sampled.agg(
            transform(
                split_points,
                lambda point: to_json(point, _MICROSECOND_TIMESTAMP_OPTIONS),
            )
        ).first()[0]

    def _slice_number(self, df: DataFrame) -> Column:
        """Count the split points at or before each hot row, using binary search."""
        sort_key = struct(*self._order)
        array_type = df.select(array(sort_key)).schema[0].dataType
        split_points = from_json(lit(f"[{','.join(self._cuts)}]"), array_type)
        strides = [2**power for power in reversed(range(len(self._cuts).bit_length()))]

        def advance(index: Column, stride: Column) -> Column:
            can_advance = try_element_at(split_points, index + stride) <= sort_key
            return when(can_advance, index + stride).otherwise(index)

        slice_index = aggregate(lit(strides), lit(0), advance)
        return when(self._hot.hold_row(), slice_index).otherwise(0)

    def _slice_edges(
        self, hot_rows: DataFrame, keys: Sequence[str], scan: _ScanSpec
    ) -> DataFrame:
        """Build boundary rows with the window values before (-1) and after (1) each hot slice."""
        summaries = hot_rows.groupBy(*keys, "_slice").agg(
            struct(*scan.summaries(struct(*self._order))).alias("_summary")
        )
        # Slices without a summary also need boundary rows. Each summary generates them for the
        # slices since the previous summary, and the last one also covers all later slices.
        slice_window = Window.partitionBy(*keys).orderBy("_slice")
        is_last = lead("_slice").over(slice_window).isNull()
        covered_slices = sequence(
            lag("_slice", default=-1).over(slice_window) + 1,
            when(is_last, len(self._cuts)).otherwise(col("_slice")),
        )
        exploded = (
            summaries.withColumns(
                {"_own_slice": col("_slice"), "_covered": covered_slices}
            )
            .withColumn("_slice", explode("_covered"))
            .withColumn("_edge", explode(lit([-1, 0, 1])))
            .withColumn(
                "_summary",
                expr("if(_slice = _own_slice AND _edge = 0, _summary, NULL)"),
            )
            .select(*keys, "_slice", "_edge", "_summary.*")
        )
        return scan.over(exploded, keys, ["_slice", "_edge"]).where("_edge != 0")


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    forward: bool = False,
) -> DataFrame:
    """Join each row to its key's latest event at or before the row's time.

    With ``forward``, use the earliest event at or after that time. Timestamp ties resolve to the
    event with the greatest values. Every row is kept; null keys and times never match. Both inputs
    are unioned into one timeline, which takes a single shuffle and generates no candidate pairs.
    """
    event_struct = struct(*(name for name in events.columns if name not in keys))

    def with_sort_columns(source: DataFrame, time_col: str) -> DataFrame:
        sort_key = -interval_since_epoch(col(time_col)) if forward else col(time_col)
        # Using the input partition as the last tiebreaker lets identical rows span slices.
        return source.withColumns(
            {"_position": sort_key, "_origin": spark_partition_id()}
        )

    valid_events = with_sort_columns(
        events.dropna(subset=[*keys, event_time]), event_time
    )
    combined = union_all(
        with_sort_columns(df, row_time).withColumn("_is_row", lit(True)),
        valid_events.select(
            *keys, "_position", "_origin", event_struct.alias("_event")
        ),
    )
    timeline = Timeline(combined, keys, ["_position", "_is_row", "_event", "_origin"])
    matched = timeline.annotate(combined, previous={"_event": col("_event")})
    return matched.where("_is_row").select(*df.columns, "_event.*")
