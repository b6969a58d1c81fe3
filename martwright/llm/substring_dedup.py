"""Substring deduplication: remove passages that already occur in an earlier document.

Every sliding window of a fixed number of words is hashed, and Spark groups the windows into
buckets by hash. A window is a duplicate if it also occurs in a document with a smaller id.
Overlapping duplicate windows are merged into the spans to remove.

Windows are shuffled in serialized chunks, at about 11 bytes per window. Each sender deduplicates
locally first, so a very common passage reaches a bucket only once per sender. The bucket is chosen
by a second hash, and bucket size stays constant as the corpus grows, which keeps the collision
probability per window near 1 in 10 ** 13.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from martwright.llm.arrays import find_run_offsets, iter_text_blocks
from martwright.llm.frames import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    column,
    let,
    prepare_workers,
)
from martwright.llm.windows import Windows
from martwright.llm.words import mix64
from martwright.operators.rows import repartition_if_small, with_computed_once
from martwright.operators.skew import splittable_join
from martwright.session import shuffle_partitions
from martwright.workspace import Workspace, materialize, run_concurrently

_BLOCK_BYTES = 3 << 20
_TEXT_BYTES_PER_BUCKET = 3 << 20
_TEXT_BYTES_PER_TASK = 256 << 20
_PENDING_PARCEL_BYTES = 32 << 20
_WINDOW_CHUNK_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "settled": pa.bool_(), "windows": pa.binary()}
)
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    max_fan_out: int = 32_768,
) -> DataFrame:
    """Return every row with its text deduplicated and the maximal removed spans in ``removed``.

    A word is removed if it lies in a window that also occurs in a document with a smaller integer
    id. Duplicates within a document are kept. Spans are ``(start, stop)`` word positions in the
    input text. A word's trailing whitespace is removed with it, and all other text is unchanged.

    Null text stays null. Rows with a null id are excluded from matching. Rows that share an id are
    not matched against each other; each is deduplicated on its own text. An existing ``removed``
    column is replaced and other columns are preserved. ``max_fan_out`` only tunes the shuffle.
    """
    if window_words < 1:
        raise ValueError("a window holds at least one word")
    prepare_workers(docs.sparkSession)
    df = docs.select(
        column(doc_id).cast("long").alias("id"),
        column(text).cast("string").alias("text"),
        struct(*(column(name) for name in docs.columns if name != text)).alias("rest"),
    )
    df, text_bytes = run_concurrently(
        docs.sparkSession,
        lambda: _with_versions(df),
        lambda: df.agg(F.sum(octet_length("text"))).first()[0] or 0,
    )
    texts = repartition_if_small(
        df.where("id IS NOT NULL").select("id", "version", "text")
    )
    routing = _Routing.sized_for(
        text_bytes, shuffle_partitions(docs.sparkSession), max_fan_out
    )
    duplicate_spans = _find_duplicate_spans(texts, window_words, routing)
    merged_spans = Workspace(docs.sparkSession).keep_and_release(
        _merged(duplicate_spans)
    )

    removed = coalesce("removed", array().cast(_SPANS_TYPE))
    cleaned = when(col("removed").isNull(), col("text")).otherwise(
        _remove_spans(removed)
    )
    joined = splittable_join(
        repartition_if_small(df), merged_spans, ["id", "version"], "left"
    )
    output_cols = [name for name in docs.columns if name.lower() != "removed"]
    return with_computed_once(joined, text=cleaned).select(
        *(
            (col("text") if name == text else col("rest")[name]).alias(name)
            for name in output_cols
        ),
        removed.alias("removed"),
    )


def _with_versions(df: DataFrame) -> DataFrame:
    """Add ``version``: a text hash for duplicate ids, else 0, which the shuffle compresses away."""
    id_flags = df.groupBy("id").agg((count("*") > 1).alias("shared"))
    flagged = df.join(
        materialize(id_flags.where("shared AND id IS NOT NULL")), "id", "left"
    )
    return flagged.withColumn(
        "version", when(col("shared"), F.hash("text")).otherwise(0)
    )


@dataclass(frozen=True)
class _Routing:
    """Routes windows to ``ways ** hops`` buckets, with one shuffle per digit of their route.

    Writing from one block to millions of buckets would produce single-window chunks, so enough
    hops are used to keep the fan-out (``ways``) under a limit: by default one for up to 100 GB of
    text and two for up to 3 PB. Bucket size is the same after every hop.
    """

    ways: int
    hops: int
    tasks: int

    @classmethod
    def sized_for(cls, text_bytes: int, min_tasks: int, max_fan_out: int) -> "_Routing":
        num_tasks = max(math.ceil(text_bytes / _TEXT_BYTES_PER_TASK), min_tasks)
        num_buckets = num_tasks * max(
            math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET / num_tasks), 1
        )
        num_hops = max(math.ceil(math.log(num_buckets, max_fan_out)), 1)
        return cls(math.ceil(num_buckets ** (1 / num_hops)), num_hops, num_tasks)

    @property
    def buckets(self) -> int:
        return self.ways**self.hops

    def send(self, sender: int, windows: Windows, settled: bool) -> pa.RecordBatch:
        """Build one hop's chunks, bucketed by shifting the next route digit into the sender id."""
        chunks = [
            {
                "bucket": (sender * self.ways + digit) % self.buckets,
                "settled": settled,
                "windows": chunk,
            }
            for digit, chunk in windows.parcels(self.ways)
        ]
        return pa.RecordBatch.from_pylist(chunks, _WINDOW_CHUNK_SCHEMA)

    def deliver(self, chunks: DataFrame) -> GroupedData:
        with_task = chunks.withColumn("task", (col("bucket") % self.tasks).cast("int"))
        return with_task.repartitionById(self.tasks, "task").groupBy("task", "bucket")


def _find_duplicate_spans(texts: DataFrame, width: int, routing: _Routing) -> DataFrame:
    """Return spans ``(id, version, start, stop)`` that together cover all duplicate windows."""

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"], _BLOCK_BYTES):
                windows = Windows.of(batch[block], width, routing.buckets)
                sender = int(windows.hash.sum()) % routing.buckets
                originals, duplicates = windows.judge()
                # Known duplicates only need to be distributed, so route them by document id.
                doc_routes = mix64(duplicates.doc_id.view(np.uint64)) % routing.buckets
                yield routing.send(
                    sender, duplicates._replace(route=doc_routes), settled=True
                )
                yield routing.send(sender, originals, settled=False)

    def forward_windows(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for windows, is_duplicate in _flag_duplicate_windows(batches):
            yield routing.send(key[-1].as_py(), windows, settled=is_duplicate)

    def emit_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows, is_duplicate in _flag_duplicate_windows(batches):
            if is_duplicate:
                yield _windows_to_spans(windows, width)

    # Sort so that a retried task forms the same blocks and flags the same duplicates.
    sorted_texts = texts.sortWithinPartitions("id", "version")
    chunk_schema = from_arrow_schema(_WINDOW_CHUNK_SCHEMA)
    chunks = sorted_texts.mapInArrow(emit_windows, chunk_schema)
    for _ in range(1, routing.hops):
        chunks = routing.deliver(chunks).applyInArrow(forward_windows, chunk_schema)
    span_schema = "id long, version int, start int, stop int"
    return routing.deliver(chunks).applyInArrow(emit_spans, span_schema)


def _flag_duplicate_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Windows, bool]]:
    """Yield ``(windows, is_duplicate)`` for a bucket, retaining only the earliest seen so far."""
    pending, pending_bytes = [b""], 0
    for batch in batches:
        known_duplicate = batch["settled"].to_numpy(zero_copy_only=False)
        chunks = batch["windows"].to_numpy(zero_copy_only=False)
        if known_duplicate.any():
            yield Windows.unpack(chunks[known_duplicate]), True
        pending.extend(chunks[~known_duplicate])
        pending_bytes += sum(map(len, chunks[~known_duplicate]))
        if pending_bytes > _PENDING_PARCEL_BYTES:
            originals, duplicates = Windows.unpack(pending).judge()
            yield duplicates, True
            pending, pending_bytes = [originals.pack()], 0
    originals, duplicates = Windows.unpack(pending).judge()
    yield duplicates, True
    yield originals, False


def _windows_to_spans(windows: Windows, width: int) -> pa.RecordBatch:
    """Collapse windows that are consecutive in both the document and the input into spans."""
    run_keys = windows.start - np.arange(len(windows.start))
    run_offsets = find_run_offsets(windows.doc_id, windows.version, run_keys)
    _, ids, versions, starts, _ = windows.take(run_offsets[:-1])
    stops = windows.start[run_offsets[1:] - 1] + np.int32(width)
    return pa.record_batch(
        {"id": ids, "version": versions, "start": starts, "stop": stops}
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``removed`` array per document."""
    doc_window = Window.partitionBy("id", "version").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(col("start") > coalesce(prev_max_stop, lit(-1)), col("start"))
    cumulative = doc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grouped = spans.withColumn("opens", group_start).withColumn(
        "start", F.max("opens").over(cumulative)
    )
    merged_spans = grouped.groupBy("id", "version", "start").agg(
        F.max("stop").alias("stop")
    )
    sorted_spans = sort_array(collect_list(struct("start", "stop")))
    return merged_spans.groupBy("id", "version").agg(sorted_spans.alias("removed"))


def _remove_spans(spans: Column) -> Column:
    def get_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], size(words))
        return flatten(
            zip_with(starts, stops, lambda a, b: F.slice(words, a + 1, b - a))
        )

    spaced_words = regexp_extract_all(
        "text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    leading_whitespace = regexp_extract("text", f"^{WHITESPACE_PATTERN}*", 0)
    return concat(
        leading_whitespace, array_join(let(spaced_words, get_remaining_words), "")
    )
