"""Algorithms on undirected graphs, represented as an edge list with columns ``a`` and ``b``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barriometer.kernels.components import label_components
from barriometer.operators.joins import Lookup, lookup_join, union_all
from barriometer.runtime import ROWS_PER_TASK, materialize, materialize_iteration

_STEPS_PER_PRUNE = 4


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with the minimum node ID in its ``component``.

    While the graph has too many edges for one task, each node is contracted into the neighbour with the lowest
    hash. Each round shrinks any graph, including long chains, by a constant factor (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). The remaining graph is labelled in a single task.
    """
    graph, edge_count = materialize_iteration(_canonicalize_edges(edges))
    contractions = []
    while edge_count > ROWS_PER_TASK.of(edges.sparkSession):
        seed = len(contractions)
        self_candidate, neighbour_candidate = (
            f"struct(xxhash64({seed}, {endpoint}) AS draw, {endpoint} AS leader)"
            for endpoint in "ab"
        )
        edges_by_node = symmetrize_edges(graph).groupBy(F.col("a").alias("node"))
        leaders = Lookup.of(
            edges_by_node.agg(
                F.expr(
                    f"min(least({self_candidate}, {neighbour_candidate})).leader AS leader"
                )
            )
        )
        contracted = graph
        for endpoint in "ab":
            joined = lookup_join(
                contracted, leaders.select(f"node AS {endpoint}", "leader"), [endpoint]
            )
            contracted = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
        contractions.append(leaders.table)
        graph, edge_count = materialize_iteration(_canonicalize_edges(contracted))

    node_type = edges.schema["a"].dataType
    labels = graph.coalesce(1).mapInArrow(
        label_components,
        StructType().add("node", node_type).add("component", node_type),
    )
    if not contractions:
        return labels
    for leaders in reversed(contractions):
        propagated = lookup_join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        labels = propagated.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    labels = materialize(labels)
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("least"))
    return lookup_join(labels, min_nodes, ["component"]).selectExpr(
        "node", "least AS component"
    )


def find_nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each ``node`` reachable from ``sources``.

    Uses breadth-first search with no depth limit, breaking ties by lowest source ID. Each iteration expands only
    the frontier. In an undirected graph it can only revisit the last two frontiers, so only those are excluded.
    Outgoing edges of visited nodes are pruned every few iterations to reduce later scans.
    """
    directed_edges = materialize(symmetrize_edges(edges))
    nodes_to_prune = []
    frontier = Lookup.of(
        sources.selectExpr("node", "0L AS hops", "node AS source").distinct()
    )
    recent_frontiers = frontier.table
    # Size-tiered compaction of completed frontiers keeps the query plan small at any depth.
    visited_tiers: list[list[DataFrame]] = [[frontier.table]]
    while frontier.rows:
        frontier_edges = lookup_join(
            directed_edges, frontier.select("node AS a", "hops", "source"), ["a"]
        )
        candidates = frontier_edges.selectExpr(
            "b AS node", "hops + 1 AS hops", "source", "true AS new"
        ).union(recent_frontiers.selectExpr("node", "hops", "source", "false AS new"))
        nearest = candidates.groupBy("node").agg(
            *(F.min(name).alias(name) for name in ("hops", "source", "new"))
        )
        previous_frontier = frontier
        frontier = Lookup.of(nearest.where("new").drop("new"))
        recent_frontiers = previous_frontier.table.union(frontier.table)
        _append_to_tiers(visited_tiers, frontier.table)
        nodes_to_prune.append(previous_frontier.table.selectExpr("node AS a"))
        if len(nodes_to_prune) == _STEPS_PER_PRUNE and frontier.rows:
            directed_edges = materialize(
                lookup_join(
                    directed_edges, union_all(nodes_to_prune), ["a"], "left_anti"
                )
            )
            nodes_to_prune = []
    return union_all([table for tier in visited_tiers for table in tier])


def _append_to_tiers(
    tiers: list[list[DataFrame]], table: DataFrame, tier_capacity: int = 16
) -> None:
    for tier in tiers:
        tier.append(table)
        if len(tier) < tier_capacity:
            return
        table = materialize(union_all(tier).hint("rebalance"))
        tier.clear()
    tiers.append([table])


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
