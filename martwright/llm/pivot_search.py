"""Exact top-k inner product search with pivot-based pruning.

Implements LAESA (Micó, Oncina and Vidal, 1994), which stores each vector's distances to a set of
pivots. By the triangle inequality, the largest difference between two vectors' distances to a
pivot is a lower bound on the distance d between them. This gives an upper bound on their inner
product, (|q|^2 + |x|^2 - d^2) / 2. Candidates are scored in descending order of that bound until it
falls below the k-th best score.

Query blocks are paired with candidate blocks, so neither side is broadcast or held by one task.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from martwright.llm.arrays import pad_to_same_width, to_lists, to_matrix
from martwright.llm.frames import (
    collect_bounded_sample,
    column,
    is_finite,
    prepare_workers,
)
from martwright.operators.ranking import top_rows
from martwright.operators.rows import union_all, with_computed_once
from martwright.workspace import materialize

# Number of vectors sampled for pivot selection. Pivots affect only performance, not results.
_PIVOT_SAMPLE_SIZE = 2_048
# Below this squared norm, inner products cannot overflow a signed 64-bit integer.
_MAX_SQUARED_NORM = 9.2e18
# Relative to the squared norms involved; well above the rounding error of a bound.
_TOLERANCE = 1e-9


def quantize_vector(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null unless all are finite and fit a long."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    is_valid = is_finite(vector) & forall(scaled, lambda x: F.abs(x) < float(1 << 62))
    return when(is_valid, transform(scaled, lambda x: floor(x)))


@dataclass(frozen=True)
class PivotTable:
    """Index of integer vectors and their pivot distances, stored as ``(id, vector, distances)``."""

    pivots: np.ndarray
    rows: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        vec_id: str = "vec_id",
        vector: str = "vector",
        num_pivots: int = 32,
    ) -> "PivotTable":
        """Build an index over all valid rows.

        A row is skipped if its id or vector is null, or if the vector has a null component or a
        norm large enough to overflow scores. Vectors with fewer dimensions are zero-padded.
        """
        prepare_workers(vectors.sparkSession)
        valid_vectors = _filter_valid_vectors(vectors, vec_id, vector)
        sample = collect_bounded_sample(valid_vectors, _PIVOT_SAMPLE_SIZE)
        pivot_vectors = select_farthest_first_pivots(
            to_matrix(sample["vector"], np.float64), num_pivots
        )
        return cls(
            pivot_vectors,
            materialize(_with_pivot_distances(valid_vectors, pivot_vectors)),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        vec_id: str = "vec_id",
        vector: str = "vector",
        block_rows: int = 16_384,
    ) -> DataFrame:
        """Return the top ``k`` matches per query as ``(query_id, rank, vec_id, score)`` rows.

        Ranks start at 1, and ties go to the smaller id. Candidates with the query's own id are
        excluded. Queries are filtered like indexed rows, then deduplicated; duplicate candidates
        are kept. Distinct query vectors that share an id are ranked separately.
        """
        if k < 1:
            raise ValueError("k is at least 1")
        valid_queries = _filter_valid_vectors(queries, vec_id, vector).distinct()
        valid_queries = materialize(_with_pivot_distances(valid_queries, self.pivots))
        hits = (
            _partition_into_tiles(valid_queries, self.rows, block_rows)
            .groupBy("tile")
            .applyInArrow(
                lambda tile: _search_tile(tile, k),
                "query_id long, query long, vec_id long, score long",
            )
        )
        top_k = top_rows(hits, ["query_id", "query"], [desc("score"), "vec_id"], k)
        return top_k.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )


class CandidateBlock:
    """A pivot table block searched by one task. ``scored`` counts the inner products computed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.scored = 0
        self._by_pivot = np.ascontiguousarray(distances.T)
        self._squares = _squared_norm_upper_bounds(vectors, distances)

    def best(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the query's top ``k`` candidates, highest score first."""
        lower_bounds = np.zeros(len(self.ids))
        for candidate_distances, query_distance in zip(
            self._by_pivot, distances, strict=True
        ):
            np.maximum(
                lower_bounds,
                np.abs(candidate_distances - query_distance),
                out=lower_bounds,
            )
        score_upper_bounds = (
            _squared_norm_upper_bounds(query, distances)
            + self._squares
            - lower_bounds**2
        ) / 2
        pending = np.argsort(-score_upper_bounds)
        pending = pending[self.ids[pending] != query_id]

        ids = self.ids[:0]
        scores = np.zeros(0, np.int64)
        batch_size = 4 * k
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            self.scored += len(batch)
            ids = np.append(ids, self.ids[batch])
            scores = np.append(scores, np.einsum("ij,j->i", self.vectors[batch], query))
            if len(scores) >= k:
                kth_score = np.partition(scores, -k)[-k]
                ids = ids[scores >= kth_score]
                scores = scores[scores >= kth_score]
                pending = pending[score_upper_bounds[pending] >= kth_score]
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def select_farthest_first_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select well-separated pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < num_pivots and min_distances.max(initial=0) > 0:
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    vectors, pivots = pad_to_same_width(vectors.astype(np.float64), pivots)
    diffs = (vectors - pivot for pivot in pivots)
    return np.sqrt(
        np.column_stack([np.einsum("ij,ij->i", diff, diff) for diff in diffs])
    )


def _squared_norm_upper_bounds(
    vectors: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Return squared norms plus a tolerance, so rounding cannot push a bound below a true score."""
    squared_norms = (vectors.astype(np.float64) ** 2).sum(axis=-1)
    return squared_norms + _TOLERANCE * (squared_norms + distances.max(axis=-1) ** 2)


def _filter_valid_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    df = vectors.select(
        column(vec_id).cast("long").alias("id"),
        column(vector).cast("array<long>").alias("given"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = with_computed_once(df.where("id IS NOT NULL"), vector=col("given")).drop(
        "given"
    )
    return df.where(squared_norm < _MAX_SQUARED_NORM)


def _with_pivot_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_distances(vectors: pa.Array) -> pa.Array:
        distance_matrix = compute_pivot_distances(to_matrix(vectors, np.int64), pivots)
        return to_lists(
            distance_matrix.ravel(), np.arange(len(distance_matrix) + 1) * len(pivots)
        )

    return df.withColumn(
        "distances", arrow_udf(compute_distances, "array<double>")("vector")
    )


def _partition_into_tiles(
    queries: DataFrame, candidates: DataFrame, block_rows: int
) -> DataFrame:
    """Create one partition (tile) for each pair of query block and candidate block."""
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    grid_height = max(math.ceil(queries.count() / block_rows), 1)
    grid_width = max(
        math.ceil(candidates.count() / block_rows), math.ceil(parallelism / grid_height)
    )
    # The partition id spreads even identical rows, and is stable on retry for materialized inputs.
    row_hash = F.hash("id", "vector", spark_partition_id())

    def replicate_to_tiles(
        df: DataFrame, first_tile: Column, num_tiles: int, step: int
    ) -> DataFrame:
        tile_ids = sequence("first", col("first") + (num_tiles - 1) * step, lit(step))
        return (
            df.withColumn("first", first_tile)
            .withColumn("tile", explode(tile_ids))
            .drop("first")
        )

    keyed_queries = queries.withColumn("query", xxhash64("vector"))
    tiled = union_all(
        replicate_to_tiles(
            keyed_queries,
            pmod(row_hash, grid_height) * grid_width,
            num_tiles=grid_width,
            step=1,
        ),
        replicate_to_tiles(
            candidates,
            pmod(row_hash, grid_width),
            num_tiles=grid_height,
            step=grid_width,
        ),
    )
    return tiled.repartitionById(grid_height * grid_width, "tile")


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    ids = tile["id"].to_numpy()
    is_query = tile["query"].is_valid().to_numpy()
    vectors = to_matrix(tile["vector"], np.int64)
    distances = to_matrix(tile["distances"], float)
    block = CandidateBlock(ids[~is_query], vectors[~is_query], distances[~is_query])
    query_rows = np.flatnonzero(is_query)
    results = [
        block.best(ids[row], vectors[row], distances[row], k) for row in query_rows
    ]
    rows = np.repeat(query_rows, [len(hit_ids) for hit_ids, _ in results])
    hit_ids, scores = np.hstack([np.zeros((2, 0), np.int64), *results])
    return pa.table(
        {
            "query_id": ids[rows],
            "query": tile["query"].take(rows),
            "vec_id": hit_ids,
            "score": scores,
        }
    )
