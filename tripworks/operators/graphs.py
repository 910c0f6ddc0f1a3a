"""Iterative algorithms on a directed graph, represented as an edge list with non-null nodes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, when

from tripworks.operators.combine import join_aggregate, union_all
from tripworks.session import get_fixed_partition_count
from tripworks.sources.scratch import IterationState, materialize

_STEPS_PER_CHECK = 12
_HUB_SELF_LOOP_PROBABILITY = 0.5


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from (`source`, `target`, `weight`) edges.

    Teleportation is modelled as a transition through a virtual hub node, so each power iteration
    step is one join and one sum. Iteration stops when the total absolute change in scores (L1
    norm) falls below `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = materialize(edges)
    nodes = materialize(_distinct_nodes(edges))
    node_count = max(nodes.count(), 1)
    transitions = materialize(
        _build_transitions_with_hub(edges, nodes, node_count, damping)
    )
    state = IterationState(edges.sparkSession)
    scores = nodes.withColumn("score", lit(1 / node_count))
    delta = math.inf
    while delta >= tolerance:
        new_scores = _propagate_scores(scores, transitions, _STEPS_PER_CHECK)
        comparison_df = state.advance(
            new_scores.join(scores.toDF("node", "before"), "node", "left")
        )
        agg_exprs = [
            "zeroifnull(sum(abs(score - before)))",
            "sum(nvl2(node, score, 0))",
        ]
        delta, non_hub_total = comparison_df.selectExpr(agg_exprs).first()
        scores = comparison_df.drop("before")
    return scores.dropna().withColumn("score", col("score") / lit(non_hub_total))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths between distinct, connected nodes.

    Each pair gets its minimum `cost` and the fewest hops (`legs`) at that cost. Edges are
    (`source`, `target`, `cost`), with non-negative integer costs.

    A shortest path of k to 2k hops is a shortest path of exactly k hops followed by one of at most
    k, so each iteration doubles the hop limit and joins only the paths that can still be extended.
    """
    spark = edges.sparkSession
    state = IterationState(spark)
    edges = state.advance(edges)
    # Pack cost and hop count into one integer so min() picks the lowest cost, then the fewest hops.
    cost_multiplier = 2 * _distinct_nodes(edges).count() + 1
    packed_length = col("length")
    hops = col("length") % cost_multiplier

    def keep_shortest(paths: DataFrame) -> DataFrame:
        non_loop_paths = paths.filter(col("source") != col("target"))
        return non_loop_paths.groupBy("source", "target").agg(
            F.min(packed_length).alias("length")
        )

    best_paths = keep_shortest(
        edges.withColumn("length", col("cost").cast("bigint") * cost_multiplier + 1)
    )
    max_hops = 1
    while not (frontier := best_paths.filter(hops == max_hops)).isEmpty():
        # The join has high fan-out, so use a fixed partition count instead of sizing by input.
        frontier = frontier.repartition(get_fixed_partition_count(spark), "source")
        extended_paths = (
            frontier.toDF("source", "via", "head")
            .join(best_paths.toDF("via", "target", "tail"), "via")
            .select("source", "target", (col("head") + col("tail")).alias("length"))
        )
        best_paths = state.advance(
            keep_shortest(union_all([best_paths, extended_paths]))
        )
        max_hops = 2 * max_hops
    cost = expr(f"length div {cost_multiplier}")
    return best_paths.select(
        "source", "target", cost.alias("cost"), hops.cast("int").alias("legs")
    )


def _distinct_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("source", "target")).alias("node")).distinct()


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, steps: int
) -> DataFrame:
    """Propagate each node's score along its outgoing transitions for `steps` iterations."""
    transitions = transitions.withColumnRenamed("node", "source")
    join_condition = expr("node <=> source")
    target = col("target").alias("node")
    incoming_score = expr("sum(score * chance) AS score")
    for _ in range(steps):
        scores = (
            scores.join(transitions, join_condition).groupBy(target).agg(incoming_score)
        )
    return scores


def _build_transitions_with_hub(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return `node` to `target` transition probabilities as `chance`. The hub is the null node."""
    edges = edges.withColumnRenamed("source", "node")
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outflow"))
    edge_prob = damping * col("weight") / col("outflow")
    teleport_prob = when(col("outflow").isNull(), 1.0).otherwise(1 - damping)
    return union_all(
        [
            join_aggregate(edges, out_weights, ["node"]).select(
                "node", "target", edge_prob.alias("chance")
            ),
            join_aggregate(nodes, out_weights, ["node"], "left").select(
                "node", teleport_prob.alias("chance")
            ),
            nodes.toDF("target").withColumn(
                "chance", lit((1 - _HUB_SELF_LOOP_PROBABILITY) / node_count)
            ),
            edges.sparkSession.range(1).select(
                lit(_HUB_SELF_LOOP_PROBABILITY).alias("chance")
            ),
        ]
    )
