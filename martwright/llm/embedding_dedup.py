"""Near-duplicate detection for embeddings using dual-tree traversal of cover trees.

Identical vectors are deduplicated into one weighted point. Each label's points are partitioned into
blocks of bounded size that mostly keep nearby points together, and each block gets a cover tree.
Spark descends a hierarchy of bounding balls to find candidate block pairs, and a task then traverses
the two trees of each pair. Pruning uses only covering radii, so the result is exact. Uniformly
distributed high-dimensional vectors allow little pruning. In that case the total work is quadratic
in a label's size, although the work per task stays bounded.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    first,
    floor,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from martwright.llm.arrays import pad_to_same_width, find_run_offsets, to_matrix
from martwright.llm.cover_tree import (
    CoverTree,
    build_tree_order,
    summarize_links,
    cosine_to_radius,
    normalize_vectors,
)
from martwright.llm.frames import (
    collect_bounded_sample,
    column,
    is_finite,
    prepare_workers,
)
from martwright.llm.groups import assign_component_leaders
from martwright.operators.skew import splittable_join
from martwright.session import shuffle_partitions
from martwright.workspace import Workspace

# Number of vectors sampled as pivots for assigning points to blocks. Only affects performance.
_NUM_PIVOTS = 512
_BALLS_PER_PARENT = 16


def group_similar_embeddings(
    df: DataFrame,
    threshold: float,
    *,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str | None = "label",
    block_points: int = 4_096,
) -> DataFrame:
    """Group near-duplicates, returning ``(vec_id, n_links, component_id, kept)`` per input row.

    Rows are linked if their labels match and their double-precision cosine similarity is at least
    ``threshold``. With ``label=None`` all rows are compared. ``n_links`` counts the other directly
    linked rows, and ``component_id`` is the smallest ID in the row's connected component.

    A row has no links if its label is null, or its vector is null, zero, or has a null or
    non-finite element. Shorter vectors are zero-padded. Duplicate rows are linked to each other.
    A row with a null ID is linked like any other but is never marked as ``kept``.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine is between -1 and 1")
    prepare_workers(df.sparkSession)
    vectors_df = df.select(
        column(vec_id).alias("id"),
        (column(label) if label else lit(True)).alias("label"),
        column(embedding).alias("vector"),
    ).withColumn("node", when(_is_linkable(), _hash_columns("label", "vector")))

    with Workspace(df.sparkSession) as workspace:
        points_df = workspace.keep(
            _get_distinct_points(vectors_df.where(_is_linkable()))
        )
        trees_df = workspace.keep(
            _build_block_trees(_assign_blocks(points_df, block_points))
        )
        pairs_df = _find_candidate_block_pairs(
            trees_df.where("first_level = 0"), cosine_to_radius(threshold), workspace
        )
        links_df = workspace.keep(_traverse_block_pairs(trees_df, pairs_df, threshold))
        link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
        nodes_df = points_df.join(link_counts_df, "node", "left").selectExpr(
            "node", "first", "copies - 1 + coalesce(links, 0) AS n_links"
        )
        nodes_df = assign_component_leaders(
            nodes_df, links_df.selectExpr("node AS a", "tied_to AS b")
        )

    component_id = coalesce("leader", "id")
    return splittable_join(
        vectors_df.select("id", "node"), nodes_df, ["node"], "left"
    ).select(
        col("id").alias(vec_id),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
    )


def _is_linkable() -> Column:
    is_nonzero = exists("vector", lambda x: x != 0)
    return col("label").isNotNull() & is_finite(col("vector")) & is_nonzero


def _hash_columns(*col_names: str) -> Column:
    """Return a 128-bit hash of the given columns as a string."""
    return concat_ws("-", *(F.hex(xxhash64(lit(seed), *col_names)) for seed in (1, 2)))


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_vectors(to_matrix(vectors, np.float64))


def _get_distinct_points(df: DataFrame) -> DataFrame:
    """Deduplicate vectors per label and add ``region``, the nearest pivot's index in tree order."""
    pivots = _to_unit_matrix(
        collect_bounded_sample(df.select("vector"), _NUM_PIVOTS)["vector"]
    )
    broadcast_pivots = df.sparkSession.sparkContext.broadcast(
        pivots[build_tree_order(pivots)[0]].astype(np.float32)
    )

    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        points, pivots = pad_to_same_width(
            _to_unit_matrix(vectors).astype(np.float32), broadcast_pivots.value
        )
        return pa.array((points @ pivots.T).argmax(axis=1))

    grouped = df.groupBy("node", "label", "vector")
    points_df = grouped.agg(count("*").alias("copies"), F.min("id").alias("first"))
    return points_df.withColumn(
        "region", arrow_udf(find_nearest_pivot, "long")("vector")
    )


def _assign_blocks(points_df: DataFrame, block_points: int) -> DataFrame:
    """Partition each label's points evenly into blocks by region. Large regions span many blocks."""
    label_window = Window.partitionBy("label")
    regions_df = points_df.groupBy("label", "region").agg(count("*").alias("size"))
    regions_df = regions_df.withColumns(
        {
            "before": F.sum("size").over(label_window.orderBy("region")) - col("size"),
            "total": F.sum("size").over(label_window),
        }
    )
    relative_position = (col("before") + pmod(xxhash64("node"), "size")) / col("total")
    block = floor(relative_position * ceil(col("total") / block_points)).alias("block")
    joined_df = splittable_join(points_df, regions_df, ["label", "region"])
    return joined_df.select("label", block, "node", "vector", "copies")


def _build_block_trees(points_df: DataFrame) -> DataFrame:
    """Add each point's position in its block's tree. The root row also stores the bounding ball."""

    def build_tree(block: pa.Table) -> pa.Table:
        points = _to_unit_matrix(block["vector"])
        order, first_level = build_tree_order(points)
        radius = np.linalg.norm(points - points[0], axis=1).max()
        null_padding = [None] * (len(points) - 1)
        tree_columns = {
            "position": np.arange(len(points)),
            "first_level": first_level,
            "centre": [points[0], *null_padding],
            "radius": [radius, *null_padding],
        }
        return pa.table(
            dict(zip(block.column_names, block.take(order).columns)) | tree_columns
        )

    tree_schema = "position long, first_level long, centre array<double>, radius double"
    schema = f"{points_df.schema.toNullable().toDDL()}, {tree_schema}"
    return _group_without_coalescing(points_df, "label", "block").applyInArrow(
        build_tree, schema
    )


def _find_candidate_block_pairs(
    roots_df: DataFrame, search_radius: float, workspace: Workspace
) -> DataFrame:
    """Descend the bounding balls to find candidate block pairs ``(label, a, b)`` with ``a <= b``."""
    levels = [roots_df.select("label", col("block").alias("ball"), "centre", "radius")]
    max_block_id = roots_df.agg(F.max("block")).first()[0] or 0
    while _BALLS_PER_PARENT ** len(levels) <= max_block_id:
        levels.append(workspace.keep(_build_enclosing_balls(levels[-1])))

    pairs_df = (
        levels[-1].where("ball = 0").selectExpr("label", "ball AS a", "ball AS b")
    )
    min_distance = (
        _euclidean_distance(col("x.centre"), col("y.centre"))
        - col("x.radius")
        - col("y.radius")
    )
    for balls_df in reversed(levels):
        for parent_col, child_col in (("a", "x"), ("b", "y")):
            children_df = balls_df.selectExpr(
                "label",
                f"ball DIV {_BALLS_PER_PARENT} AS {parent_col}",
                f"struct(*) AS {child_col}",
            )
            pairs_df = pairs_df.join(children_df, ["label", parent_col])
        pairs_df = pairs_df.where(
            expr("x.ball <= y.ball") & (min_distance <= search_radius)
        )
        pairs_df = pairs_df.selectExpr("label", "x.ball AS a", "y.ball AS b")
    return pairs_df


def _build_enclosing_balls(balls_df: DataFrame) -> DataFrame:
    """Build a parent ball around each group of consecutive balls, centred on the first one."""
    parent_id = expr(f"ball DIV {_BALLS_PER_PARENT}")
    parent_centre = first("centre").over(
        Window.partitionBy("label", parent_id).orderBy("ball")
    )
    children_df = balls_df.withColumns({"ball": parent_id, "around": parent_centre})
    enclosing_radius = _euclidean_distance(col("around"), col("centre")) + col("radius")
    return children_df.groupBy("label", "ball").agg(
        first("around").alias("centre"), F.max(enclosing_radius).alias("radius")
    )


def _euclidean_distance(left: Column, right: Column) -> Column:
    diffs = zip_with(left, right, lambda x, y: zeroifnull(x) - zeroifnull(y))
    return sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))


def _traverse_block_pairs(
    trees_df: DataFrame, pairs_df: DataFrame, threshold: float
) -> DataFrame:
    """Return one ``(node, links, tied_to)`` row per linked point in each block pair."""

    def traverse_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("position", "ascending")])
        points = _to_unit_matrix(table["vector"])
        first_level = table["first_level"].to_numpy()
        weights = table["copies"].to_numpy()
        offsets = find_run_offsets(table["block"].to_numpy())
        blocks = (slice(*bounds) for bounds in pairwise(offsets))
        trees = [
            CoverTree(points[block], first_level[block], weights[block])
            for block in blocks
        ]
        link_counts, roots = summarize_links(trees[0], trees[-1], threshold)
        nodes = table["node"]
        summary = pa.table(
            {"node": nodes, "links": link_counts, "tied_to": nodes.take(roots)}
        )
        return summary.filter(link_counts > 0)

    pair_blocks_df = pairs_df.withColumn(
        "block", explode(array_distinct(array("a", "b")))
    )
    pair_points_df = pair_blocks_df.join(
        trees_df.drop("centre", "radius"), ["label", "block"]
    )
    return _group_without_coalescing(pair_points_df, "label", "a", "b").applyInArrow(
        traverse_pair, "node string, links long, tied_to string"
    )


def _group_without_coalescing(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so AQE does not coalesce small, CPU-heavy partitions."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)
