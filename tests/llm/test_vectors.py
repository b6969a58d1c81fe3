"""Tests for embedding grouping and top-k search against brute-force results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from martwright.llm import cover_tree
from martwright.llm.arrays import offsets_to_row_indices
from martwright.llm.cover_tree import (
    CoverTree,
    build_tree_order,
    summarize_links,
    normalize_vectors,
)
from martwright.llm.embedding_dedup import (
    _find_candidate_block_pairs,
    group_similar_embeddings,
)
from martwright.llm.pivot_search import (
    CandidateBlock,
    PivotTable,
    select_farthest_first_pivots,
    compute_pivot_distances,
    quantize_vector,
)
from martwright.workspace import Workspace
from tests.llm import brute_force
from tests.support import to_multiset, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
VECTORS_SCHEMA = "vec_id long, vector array<long>"
NAN, INFINITY = float("nan"), float("inf")


def generate_clustered_vectors(
    seed: int, count: int, dimensions: int = 6
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dimensions))[rng.integers(12, size=count)]
    return centres + rng.normal(size=centres.shape) * rng.choice(
        [0.001, 0.1, 0.4], (count, 1)
    )


def build_cover_tree(vectors: np.ndarray) -> CoverTree:
    order, first_level = build_tree_order(normalize_vectors(vectors))
    return CoverTree(normalize_vectors(vectors)[order], first_level, order % 3 + 1)


def test_cover_tree_levels_are_nested_with_halving_radii():
    tree = build_cover_tree(generate_clustered_vectors(1, 600))
    for depth, (level, child_level) in enumerate(zip(tree.levels, tree.levels[1:])):
        assert set(level.bounds) <= set(child_level.bounds)
        assert level.radii.max() <= 2 / 2**depth + 1e-9
        if depth + 1 < cover_tree.MAX_LEVEL:
            node_starts = child_level.bounds[:-1]
            centres = tree.points[node_starts]
            parents = offsets_to_row_indices(level.bounds)[node_starts]
            siblings = np.triu(parents[:, None] == parents, 1)
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert (distances[siblings] > 1 / 2**depth).all()


@pytest.mark.parametrize("threshold", [-0.5, 0.9, 0.98, 0.999999])
@pytest.mark.parametrize("with_itself", [True, False])
def test_dual_tree_traversal_matches_brute_force(threshold, with_itself):
    vectors = generate_clustered_vectors(2, 700)
    trees = (
        [build_cover_tree(vectors)]
        if with_itself
        else [build_cover_tree(vectors[:400]), build_cover_tree(vectors[400:])]
    )
    points = np.vstack([tree.points for tree in trees])
    side = np.arange(700) if with_itself else np.arange(700) < 400
    adjacency = (points @ points.T >= threshold) & (side[:, None] != side)
    link_counts, roots = summarize_links(trees[0], trees[-1], threshold)
    assert (
        link_counts.tolist()
        == (adjacency @ np.concatenate([tree.weights for tree in trees])).tolist()
    )
    assert roots.tolist() == brute_force.find_component_ids(range(700), adjacency)


def test_tight_cluster_yields_single_linked_node_pair():
    tree = build_cover_tree(1 + np.random.default_rng(3).normal(size=(2_000, 8)) * 0.01)
    assert (
        sum(len(a) for _, a, _ in cover_tree.find_linked_nodes(tree, tree, 0.98)) == 1
    )


def test_only_neighbouring_blocks_are_paired(spark):
    bounding_balls = [
        (0, n, [np.cos(n / 100), np.sin(n / 100)], 0.004) for n in range(300)
    ]
    roots_df = table(
        spark,
        "label int, block long, centre array<double>, radius double",
        bounding_balls,
    )
    pairs_df = _find_candidate_block_pairs(roots_df, 0.005, Workspace(spark))
    assert to_multiset(pairs_df, "a", "b") == to_multiset(
        (a, b) for a in range(300) for b in (a, a + 1) if b < 300
    )


@pytest.mark.parametrize("block_points", [8, 4_096])
def test_embedding_groups_match_brute_force(spark, block_points):
    rows = [
        (n * 7 % 401, list(v), n % 3 // 2)
        for n, v in enumerate(generate_clustered_vectors(4, 400))
    ]
    chain = [(500 - n, [np.cos(n * 0.15), np.sin(n * 0.15)], 5) for n in range(30)]
    duplicates = [(600 + n, rows[0][1], 0) for n in range(150)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, INFINITY],
    ] * 2
    edge_cases = [(900 + n, vector, 5) for n, vector in enumerate(invalid_vectors)]
    edge_cases += [
        (950, [1.0], None),
        (951, [1.0], None),
        (952, [3.0], 5),
        (None, [1.0, -0.0], 5),
    ]
    rows += [*chain, *duplicates, *edge_cases, rows[5], (rows[6][0], [0.0, -1.0], 7)]
    vectors_df = table(spark, EMBEDDINGS_SCHEMA, rows).withColumns(
        {"node": lit(1), "kept": lit(2)}
    )
    groups_df = group_similar_embeddings(vectors_df, 0.98, block_points=block_points)
    assert to_multiset(groups_df) == to_multiset(
        brute_force.embedding_groups(rows, 0.98)
    )


def test_grouping_without_labels_handles_extreme_magnitudes(spark):
    rows = [(1, [1e300, 1e300], 1), (2, [1e-300, 1e-300], 2), (3, [1.0, -1.0], None)]
    groups_df = group_similar_embeddings(
        table(spark, EMBEDDINGS_SCHEMA, rows), 0.98, label=None
    )
    assert to_multiset(groups_df) == to_multiset(
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )


def test_empty_table_has_no_embedding_groups(spark):
    assert (
        group_similar_embeddings(table(spark, EMBEDDINGS_SCHEMA, []), 0.98).count() == 0
    )


@pytest.mark.parametrize("block_rows", [16, 16_384])
def test_search_matches_brute_force_with_many_ties(spark, block_rows):
    valid_rows = list(
        enumerate(np.random.default_rng(5).integers(-2, 3, (200, 4)).tolist())
    )
    valid_rows += [
        valid_rows[0],
        (300, []),
        (310, [2]),
        (320, [1, 1, 1, 1, 9]),
        (330, [3_000_000_001]),
    ]
    invalid_rows = [(None, [9, 9]), (400, None), (410, [9, None]), (420, [2**40])]
    vectors_df = table(spark, VECTORS_SCHEMA, valid_rows + invalid_rows).withColumn(
        "distances", lit(1)
    )
    queries_df = vectors_df.where("vec_id % 10 = 0")
    result_df = PivotTable.build(vectors_df).search(
        queries_df, 7, block_rows=block_rows
    )
    queries = {n: vector for n, vector in valid_rows if n % 10 == 0}
    assert to_multiset(result_df) == to_multiset(
        brute_force.top_k(queries.items(), valid_rows, 7)
    )


def test_pivots_prune_most_candidates_for_clustered_vectors():
    vectors = np.floor(
        normalize_vectors(generate_clustered_vectors(6, 5_000)) * 1_024
    ).astype(np.int64)
    distances = compute_pivot_distances(
        vectors, select_farthest_first_pivots(vectors[:500].astype(float), 32)
    )
    block = CandidateBlock(np.arange(5_000), vectors, distances)
    for query_id in range(20):
        ids, scores = block.best(query_id, vectors[query_id], distances[query_id], 10)
        ranked_ids = [
            n
            for n in np.argsort(-(vectors @ vectors[query_id]), stable=True)
            if n != query_id
        ]
        assert (
            ids.tolist() == ranked_ids[:10]
            and (scores == vectors[ids] @ vectors[query_id]).all()
        )
    assert block.scored < 20 * 5_000 / 10


def test_search_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = table(spark, VECTORS_SCHEMA, [(1, [1]), (2, [-4])])
    assert to_multiset(
        PivotTable.build(vectors_df).search(vectors_df, 10)
    ) == to_multiset([(1, 1, 2, -4), (2, 1, 1, -4)])
    empty_df = vectors_df.limit(0)
    assert PivotTable.build(empty_df).search(vectors_df, 10).count() == 0
    assert PivotTable.build(vectors_df).search(empty_df, 10).count() == 0


def test_quantize_vector_rounds_down_and_returns_null_for_invalid_input(spark):
    vectors = [[0.5, -0.0001, 1.0], [1.0, None], [NAN], [-INFINITY], [1e30], None]
    quantized_df = table(spark, "v array<float>", zip(vectors)).select(
        quantize_vector(col("v"), 1_024)
    )
    assert [row[0] for row in quantized_df.collect()] == [[512, -1, 1_024], *[None] * 5]
