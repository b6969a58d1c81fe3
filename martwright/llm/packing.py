"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Spark builds a histogram of chunk lengths, the minimum bin slack heuristic turns it into a global
packing plan, and each chunk is placed by its rank among chunks of the same length. Only the
histogram is collected to the driver, and it has at most one row per possible length.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from martwright.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    to_binary,
    to_lists,
)
from martwright.llm.bin_slack import BinPattern, plan_packing
from martwright.llm.frames import (
    column,
    prepare_workers,
    text_udf,
    sanitize_text,
    explode_structs,
)
from martwright.llm.tokenizing import DocumentTokenizer
from martwright.operators.rows import repartition_if_small
from martwright.session import shuffle_partitions
from martwright.workspace import materialize

_CHUNKS_TYPE = "array<struct<piece: int, start: long, length: long, ids: binary>>"
_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_ALLOCATION_TYPE = pa.struct(
    {n: pa.int64() for n in ("first_rank", "first_bin", "per_bin", "first_offset")}
)
_SALT_BUCKETS_PER_TASK = 4


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document into chunk rows ``(doc_id, piece, start, length, ids)``.

    Documents longer than ``capacity`` tokens are split so that the first chunk holds the remainder
    and the rest are full. ``ids`` holds little-endian unsigned 32-bit integers. Null or empty text
    yields only the end token. Null document ids and duplicate rows are processed normally.
    """
    prepare_workers(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    chunk_udf = text_udf(
        lambda texts: _split_into_chunks(
            *broadcast_tokenizer.value.encode(texts), capacity
        ),
        _CHUNKS_TYPE,
    )
    texts = repartition_if_small(docs).select(
        column(doc_id), sanitize_text(text).alias("text")
    )
    return explode_structs(texts, chunk_udf("text")).drop("text")


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk.

    Sequences are numbered from 0 and filled contiguously. Raises ValueError unless every ``length``
    is between 1 and ``capacity``. Chunks of equal length are ranked by row hash, so placement is
    deterministic across task retries. Existing output columns are overwritten, and all other
    columns are shuffled once.
    """
    spark = chunks.sparkSession
    passthrough_cols = [
        column(name)
        for name in chunks.columns
        if name.lower() not in _PLACEMENT_COLUMNS
    ]
    salted = materialize(
        chunks.select(
            struct(*passthrough_cols).alias("row"),
            coalesce(col("length").cast("long"), lit(0)).alias("length"),
            xxhash64(*passthrough_cols).alias("row_hash"),
        ).withColumn("lane", _lane(shuffle_partitions(spark) * _SALT_BUCKETS_PER_TASK))
    )
    histogram = dict(salted.groupBy("length").count().take(capacity + 1))
    # Plan size is bounded by capacity alone: one row per length and a few allocations per pattern.
    plan = spark.createDataFrame(
        _allocate_rank_ranges(plan_packing(histogram, capacity))
    )

    allocation = element_at(
        F.filter("claims", lambda x: x.first_rank <= col("rank")), -1
    )
    allocated = (
        _rank_within_length(salted)
        .join(broadcast(plan), "length")
        .withColumn("claim", allocation)
    )
    return allocated.selectExpr(
        "row.*",
        "claim.first_bin + (rank - claim.first_rank) DIV claim.per_bin AS sequence_id",
        "claim.first_offset + (rank - claim.first_rank) % claim.per_bin * length AS offset",
    )


def assemble_sequences(packed: DataFrame, *, doc_id: str = "doc_id") -> DataFrame:
    """Aggregate packed chunks into one row ``(sequence_id, doc_ids, offsets, ids)`` per sequence."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", column(doc_id).alias("id"), "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            col("parts.id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def _split_into_chunks(
    token_ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> pa.Array:
    chunk_offsets = sizes_to_offsets(-(-np.diff(doc_offsets) // capacity))
    doc_indices = offsets_to_row_indices(chunk_offsets)
    chunk_indices = np.arange(len(doc_indices))
    stops = (
        doc_offsets[doc_indices + 1]
        - (chunk_offsets[doc_indices + 1] - 1 - chunk_indices) * capacity
    )
    split_points = np.append(0, stops)
    fields = {
        "piece": (chunk_indices - chunk_offsets[doc_indices]).astype(np.int32),
        "start": split_points[:-1] - doc_offsets[doc_indices],
        "length": np.diff(split_points),
        "ids": to_binary(token_ids, split_points),
    }
    return to_lists(pa.record_batch(fields).to_struct_array(), chunk_offsets)


def _lane(num_buckets: int) -> Column:
    """Return a salt bucket for each row.

    Hashing the partition id spreads even identical rows across buckets. The caller materializes
    the salt, so it stays stable.
    """
    return pmod(F.hash("row_hash", spark_partition_id()), num_buckets)


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Rank the chunks of each length from 0, using salt buckets to avoid skew on common lengths."""
    bucket_sizes = chunks.groupBy("length", "lane").count()
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets = bucket_sizes.select(
        "length", "lane", (running_total - col("count")).alias("before")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("row_hash")
    )
    ranked = chunks.withColumn("in_lane", rank_in_bucket).join(
        bucket_offsets, ["length", "lane"]
    )
    return ranked.select("row", "length", expr("before + in_lane - 1 AS rank"))


def _allocate_rank_ranges(patterns: Iterable[BinPattern]) -> pa.Table:
    """Return, for each chunk length, the ordered rank ranges allocated to the bin patterns."""
    allocations = defaultdict(list)
    next_rank = Counter()
    next_bin = 0
    for length_counts, num_bins in patterns:
        offset = 0
        for length, count in length_counts.items():
            allocations[length].append((next_rank[length], next_bin, count, offset))
            next_rank[length] += count * num_bins
            offset += count * length
        next_bin += num_bins
    schema = pa.schema({"length": pa.int64(), "claims": pa.list_(_ALLOCATION_TYPE)})
    return pa.table([list(allocations), list(allocations.values())], schema=schema)
