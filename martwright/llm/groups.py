"""Group linked near-duplicates into connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from martwright.operators.components import connected_components
from martwright.operators.skew import splittable_join
from martwright.workspace import materialize

_LINKS_PER_CHUNK = 500_000


class DisjointSets:
    """Vectorized union-find over ``0 .. size - 1``. Each set's root is its smallest member."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def assign_component_leaders(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add a ``leader`` column with the minimum ``first`` in each node's connected component.

    A node represents all exact duplicates of one value. ``nodes_df`` has one ``(node, first, ...)``
    row per node, where ``first`` is its smallest member. ``links_df`` has node pairs ``(a, b)``.
    """
    components_df = connected_components(_preaggregate_links(links_df.select("a", "b")))
    leaders_df = (
        components_df.join(nodes_df, "node")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    node_leaders_df = splittable_join(components_df, leaders_df, ["component"]).drop(
        "component"
    )
    result_df = nodes_df.join(node_leaders_df, "node", "left").withColumn(
        "leader", coalesce("leader", "first")
    )
    return materialize(result_df)


def _preaggregate_links(links_df: DataFrame) -> DataFrame:
    """Reduce each bounded chunk of links to star graphs with the same connected components."""

    def reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= _LINKS_PER_CHUNK:
                yield _to_star_edges(pa.concat_batches(chunk))
                chunk = []
        if chunk:
            yield _to_star_edges(pa.concat_batches(chunk))

    return links_df.distinct().mapInArrow(reduce_to_stars, links_df.schema)


def _to_star_edges(links: pa.RecordBatch) -> pa.RecordBatch:
    nodes = pa.concat_arrays(links.columns).unique().sort()
    components = DisjointSets(len(nodes))
    components.join(
        *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in links.columns)
    )
    leaves = np.flatnonzero(components.roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(leaves), nodes.take(components.roots[leaves])], links.schema
    )
