"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter. Each step is a
per-node min aggregation and a join, so no task has to hold a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripworks.operators.combine import join_aggregate
from tripworks.sources.scratch import IterationState


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected (`source`, `target`) edges to its component's `root`.

    Nodes may have any orderable type. The root is the component's minimum node and has no output
    row of its own.
    """
    state = IterationState(edges.sparkSession)
    descending_pair = ("greatest(source, target)", "least(source, target)")
    current_edges = state.advance(
        _explode_pairs(edges.filter("source != target"), descending_pair).distinct()
    )
    while not _has_converged(current_edges):
        current_edges = state.advance(_small_star(_large_star(current_edges)))
    return current_edges.withColumnRenamed("other", "root")


def _explode_pairs(df: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Explode each row into one (`node`, `other`) row per pair of SQL expressions."""
    structs = ", ".join(
        f"struct({node} AS node, {other} AS other)" for node, other in pairs
    )
    return df.selectExpr(f"inline(array({structs}))")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return _explode_pairs(edges, ("node", "other"), ("other", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(expr("least(node, min(other)) AS least"))
    return join_aggregate(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    ascending_edges = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return _explode_pairs(ascending_edges, ("other", "least")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_edges = _explode_pairs(
        _with_min_neighbour(edges), ("node", "least"), ("other", "least")
    )
    return new_edges.filter("node != other").distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    is_unconverged = expr("bool_or(other < node) AND count(*) > 1 AS unsettled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_unconverged)
        .filter("unsettled")
        .isEmpty()
    )
