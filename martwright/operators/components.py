"""Connected components by randomised contraction.

The method is that of Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from martwright.operators.skew import salted_join, splittable_join
from martwright.workspace import Workspace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(a, b)`` with its component's representative.

    Returns ``(node, component)`` for every node that has an edge to another node.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours, until no
    edges remain. A ranking is used for two iterations: the second collapses the star subgraphs
    created by the first. The first ranking is by value, since callers connect a group to its
    smallest member. Later rankings use a reseeded hash, which removes a constant fraction of the
    nodes on average, so even a long chain takes a logarithmic number of iterations. Each iteration
    is materialized, which keeps plans short and limits the cost of a lost executor to one iteration.
    """
    with Workspace(edges.sparkSession) as workspace:
        mappings = []
        edges = workspace.keep(edges.where("a != b").select("a", "b"))
        while not edges.isEmpty():
            mappings.append(
                workspace.keep(_merge_with_neighbours(edges, seed=len(mappings) // 2))
            )
            edges = workspace.keep(_contract_graph(edges, mappings[-1]))
        if not mappings:
            return edges.toDF("node", "component").limit(0)
        return materialize(_compose_component_labels(mappings))


def group_by_shared_values(
    pairs: DataFrame, member_col: str, value_col: str, max_members: int | None = None
) -> DataFrame:
    """Group members that are connected through shared values of ``value_col``.

    ``pairs`` is a materialized table of distinct pairs. Values with more than ``max_members``
    members are ignored. Returns ``(member_col, component)`` for groups of two or more. A value's
    members are connected only to its smallest member, so there are fewer edges than pairs.
    """
    pairs = pairs.select(member_col, value_col).dropna()
    member_count = col("sharers")
    is_eligible = (
        member_count >= 2
        if max_members is None
        else member_count.between(2, max_members)
    )
    value_stats = pairs.groupBy(value_col).agg(
        F.min(member_col).alias("b"), count("*").alias("sharers")
    )
    edges = salted_join(
        pairs, value_stats.where(is_eligible), [value_col]
    ).withColumnRenamed(member_col, "a")
    return connected_components(edges).withColumnRenamed("node", member_col)


def _merge_with_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranks = {
        endpoint: f"xxhash64({seed}, {endpoint})" if seed else "0" for endpoint in "ab"
    }
    endpoints = ", ".join(
        f"struct({rank} AS rank, {endpoint} AS node)"
        for endpoint, rank in ranks.items()
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({endpoints}) AS offer"
    )
    return candidates.groupBy("node").agg(expr("min(offer).node AS component"))


def _contract_graph(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in "ab":
        joined = splittable_join(
            relabelled, mapping.withColumnRenamed("node", endpoint), [endpoint]
        )
        relabelled = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    return (
        relabelled.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compose_component_labels(mappings: list[DataFrame]) -> DataFrame:
    """Resolve each node's final label, joining the mappings in reverse to start with the smallest."""
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = splittable_join(
            mapping, labels.toDF("component", "onward"), ["component"], "left"
        )
        labels = joined.selectExpr("node", "coalesce(onward, component) AS component")
    return labels
