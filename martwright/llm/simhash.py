"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Each fingerprint is split into three segments. If two fingerprints differ in at most two bits, one
segment is identical in both, and the next one shares a nearby Golay codeword. Pairing each segment
with each codeword near the next segment therefore gives the join keys for candidate pairs, which
are then verified by Hamming distance.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    col,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from martwright.llm import golay
from martwright.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    offsets_to_row_indices,
    concat_ranges,
    to_lists,
)
from martwright.llm.frames import column, prepare_workers, text_udf, sanitize_text
from martwright.llm.groups import assign_component_leaders
from martwright.llm.words import Words
from martwright.llm.xxh64 import span_hashes
from martwright.operators.ranking import top_rows
from martwright.operators.rows import repartition_if_small
from martwright.operators.skew import salted_join, splittable_join
from martwright.workspace import Workspace, materialize

MAX_HAMMING_DISTANCE = 2

# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_BYTE_BITS_LOOKUP = np.arange(256) >> np.arange(8)[:, None] & 1
# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
_SEED = 42
_BLOCK_BYTES = 1 << 19


def group_by_simhash(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_limit: int = 16,
) -> DataFrame:
    """Group near duplicates, returning ``(doc_id, fingerprint, component_id)`` per input row.

    Fingerprints match if they differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. Matching is exhaustive; ``bucket_limit`` only selects
    the strategy. ASCII letters are lowercased. Texts that are null or have no words get
    fingerprint 0, which is matched normally. Rows that share an id are fingerprinted
    independently. ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = _compute_fingerprints(docs, doc_id, text, shingle_words)
    nodes = _assign_group_representatives(fingerprints, max_distance, bucket_limit)
    return salted_join(fingerprints, nodes.select("node", "leader"), ["node"]).select(
        col("member.id").alias(doc_id),
        col("node").alias("fingerprint"),
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_limit: int = 16,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``group_by_simhash``.

    The row with the smallest id is kept, with ties broken by text hash.
    """
    fingerprints = _compute_fingerprints(docs, doc_id, text, shingle_words)
    nodes = _assign_group_representatives(fingerprints, max_distance, bucket_limit)
    representatives = nodes.where("first = leader").select(
        col("leader").alias("member")
    )
    keyed_docs = docs.select(_member_key(doc_id, text), struct("*").alias("row"))
    # Deduplication runs both before and after a single shuffle, which the join then reuses.
    deduplicated = top_rows(keyed_docs, ["member"], ["member"], 1)
    return deduplicated.join(representatives, "member", "left_semi").select("row.*")


def compute_fingerprints(texts: pa.Array, shingle_words: int = 3) -> pa.Array:
    """Compute a 64-bit SimHash fingerprint for each text.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles.
    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    delimited_words = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.string()), "", " "
    )
    data, word_starts = from_binary(delimited_words.take(words.codes))

    word_counts = np.diff(words.bounds)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = word_starts[first_words]
    stops = word_starts[first_words + np.repeat(widths, shingle_counts)] - 1
    return pa.array(
        _majority_bits(
            span_hashes(data, starts, stops, _SEED), sizes_to_offsets(shingle_counts)
        )
    )


def fingerprint_links(
    fingerprints: DataFrame, workspace: Workspace, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return edges ``(a, b)`` that connect all fingerprints within ``max_distance`` of each other.

    Expects distinct fingerprints in ``node``. Only buckets of up to ``bucket_limit`` fingerprints
    are self-joined. Larger buckets are connected through their one-bit neighbours, which is also
    exact and scales linearly.
    """
    keys = arrow_udf(_golay_keys, "array<long>")("node")
    entries = fingerprints.select("node", explode_outer(keys).alias("key"))
    bucket_sizes = (
        entries.groupBy("key").agg(count("*").alias("size")).where("size > 1")
    )
    collisions = workspace.keep(splittable_join(entries, bucket_sizes, ["key"]))

    small_buckets = collisions.where(col("size") <= bucket_limit)
    candidates = small_buckets.selectExpr("key", "node AS a").join(
        small_buckets.selectExpr("key", "node AS b"), "key"
    )
    verified = candidates.where(f"a < b AND bit_count(a ^ b) <= {max_distance}").select(
        "a", "b"
    )
    large_bucket_nodes = (
        collisions.where(col("size") > bucket_limit).select("node").distinct()
    )
    return verified.unionByName(
        _links_via_bit_neighbours(large_bucket_nodes, max_distance)
    )


def _links_via_bit_neighbours(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints that are within one bit of a common value.

    Any two fingerprints up to two bits apart have such a value. At most 65 fingerprints share one,
    all within two bits of each other, so a star graph connects them. For a ``max_distance`` of 1,
    the centre of the star must be the value itself.
    """
    flip_masks = array(
        lit(0), *(shiftleft(lit(1).cast("long"), bit) for bit in range(64))
    )
    neighbours = fingerprints.select(
        col("node").alias("a"), explode(flip_masks).alias("flip")
    )
    centre_candidate = when(bit_count("flip") < max_distance, col("a"))
    centre = F.min(centre_candidate).over(Window.partitionBy(expr("a ^ flip")))
    return neighbours.select("a", centre.alias("b")).where("a != b")


def _member_key(doc_id: str, text: str) -> Column:
    """Build the composite key that identifies a row and orders it within its group."""
    return struct(
        column(doc_id).isNull().alias("lacks_id"),
        column(doc_id).alias("id"),
        xxhash64(column(text)).alias("text_hash"),
    ).alias("member")


def _compute_fingerprints(
    docs: DataFrame, doc_id: str, text: str, shingle_words: int
) -> DataFrame:
    prepare_workers(docs.sparkSession)
    fingerprint_udf = text_udf(
        lambda texts: compute_fingerprints(texts, shingle_words), "long", _BLOCK_BYTES
    )
    node = fingerprint_udf(sanitize_text(text)).alias("node")
    return materialize(
        repartition_if_small(docs).select(_member_key(doc_id, text), node)
    )


def _assign_group_representatives(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"Golay keys find distances from 0 to {MAX_HAMMING_DISTANCE}")
    with Workspace(fingerprints.sparkSession) as workspace:
        nodes = workspace.keep(
            fingerprints.groupBy("node").agg(F.min("member").alias("first"))
        )
        return assign_component_leaders(
            nodes, fingerprint_links(nodes, workspace, max_distance, bucket_limit)
        )


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each row's hashes, counting bits with per-byte histograms."""
    histogram_offsets = offsets_to_row_indices(offsets) << 8
    bit_counts = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(
            histogram_offsets | byte, minlength=(len(offsets) - 1) << 8
        )
        bit_counts.append(
            np.einsum("ij,kj->ik", histograms.reshape(-1, 256), _BYTE_BITS_LOOKUP)
        )
    majority = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return np.packbits(majority, bitorder="little").view("<i8")


def _golay_keys(fingerprints: pa.Array) -> pa.Array:
    """Return 3 to 18 join keys per fingerprint.

    Each key packs a segment's index, its bits and the index of a codeword near the next segment.
    """
    segments = [
        fingerprints.to_numpy() >> offset & ((1 << width) - 1)
        for offset, width in _SEGMENTS
    ]
    keys = []
    for index, segment in enumerate(segments):
        codeword_indices = golay.find_nearby_codeword_indices(
            segments[(index + 1) % len(segments)]
        )
        keys.append(
            (index << golay.WORD_BITS | segment[:, None]) << golay.INDEX_BITS
            | codeword_indices
        )
    keys = np.hstack(keys)
    is_distinct = np.diff(keys, axis=1, prepend=-1) != 0
    return to_lists(keys[is_distinct], sizes_to_offsets(is_distinct.sum(axis=1)))
