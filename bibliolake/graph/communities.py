"""Modularity-based community detection using a parallel Louvain method (Blondel et al., 2008).

Each node moves to the neighbouring community with the highest modularity gain. Communities are then
contracted into nodes and the process repeats on the smaller graph. All decisions depend on integer
weights and hashes of node ids, so the result does not depend on how the data is partitioned.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bibliolake.graph.edges import (
    symmetrize_edges,
    estimate_edge_partitions,
    held_edges,
    simplify_edges,
)
from bibliolake.graph.labels import compose_levels, relabel_nodes
from bibliolake.operators.skew import lookup
from bibliolake.runtime.scratch import stage_with_count, stage_measured

# Percentage of nodes allowed to move in a sweep. Freezing the rest keeps neighbours from swapping
# communities indefinitely. It is halved after each sweep without improvement.
_MOVABLE_NODE_PERCENT = 80

# A level has converged after this many consecutive sweeps without improvement.
_EARLY_STOPPING_ROUNDS = 3

# To limit skew, a node's candidate moves are salted across one task per this much of its degree.
_DEGREE_PER_TASK = 10_000


def modularity_communities(edges: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Return each non-isolated ``node`` with its community label, ``leader``.

    Edges are undirected and deduplicated. A node only joins a neighbour's community, so no
    community spans multiple connected components. Every improvement is kept. Sweeps continue until
    one adds less than ``tolerance`` times the level's cumulative gain, and levels stop by the same
    rule. The threshold is relative because the first moves in a dense graph gain very little but
    enable large gains later.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    graph, n_edges = stage_with_count(
        symmetrize_edges(simplify_edges(edges)).selectExpr("*", "1L AS weight")
    )
    nodes, total_weight, modularity = _compute_graph_stats(graph)
    singletons = nodes.selectExpr("node", "node AS leader")
    levels = []
    initial_modularity = modularity
    while total_weight:
        level = _run_local_moves(graph, n_edges, nodes, total_weight, tolerance)
        if level is None:
            break
        graph, n_edges = stage_with_count(
            relabel_nodes(graph, level, "source", "target")
            .groupBy("source", "target")
            .agg(expr("sum(weight) AS weight"))
        )
        nodes, _, new_modularity = _compute_graph_stats(graph)
        gain = new_modularity - modularity
        modularity = new_modularity
        if gain > 0:
            levels.append(level)
        if gain <= 0 or gain < tolerance * (modularity - initial_modularity):
            break
    return compose_levels(levels or [singletons])


def _compute_graph_stats(graph: DataFrame) -> tuple[DataFrame, int, float]:
    """Return the node degrees, their sum, and the modularity of singleton communities."""
    nodes, metrics = stage_measured(
        graph.groupBy(expr("source AS node")).agg(
            expr("sum(weight) AS degree"),
            expr("sum(if(source = target, weight, 0)) AS inner"),
        ),
        total="sum(degree)",
        inside="sum(inner)",
        squares="sum(CAST(degree AS decimal(18)) * CAST(degree AS decimal(18)))",
    )
    if not metrics["total"]:
        return nodes, 0, 0.0
    total_weight = metrics["total"]
    return (
        nodes,
        total_weight,
        metrics["inside"] / total_weight - int(metrics["squares"]) / total_weight**2,
    )


def _run_local_moves(
    graph: DataFrame,
    n_edges: int,
    nodes: DataFrame,
    total_weight: int,
    tolerance: float,
) -> DataFrame | None:
    """Return the best ``node`` to ``leader`` assignment found, or None if no move improves modularity."""
    degrees = nodes.selectExpr("node AS target", "degree")
    assignments = nodes.selectExpr("node", "degree", "node AS leader")
    best_assignments = None
    best_gain = 0.0
    n_stalled = 0
    n_partitions = estimate_edge_partitions(graph.sparkSession, n_edges)
    with held_edges(
        lookup(graph.where("source != target"), degrees, "target")
    ) as join_out_edges:
        for sweep in count():
            next_assignments, metrics = stage_measured(
                _run_sweep(
                    join_out_edges,
                    assignments,
                    total_weight,
                    sweep,
                    _MOVABLE_NODE_PERCENT >> n_stalled,
                    n_partitions,
                ),
                gained="double(sum(gained))",
                promised="double(2 * sum(promised))",
            )
            if sweep:
                n_stalled = (
                    0
                    if metrics["gained"] > (1 + tolerance) * best_gain
                    else n_stalled + 1
                )
            if metrics["gained"] > best_gain:
                best_assignments, best_gain = (
                    assignments.select("node", "leader"),
                    metrics["gained"],
                )
            if (
                metrics["promised"] <= tolerance * best_gain
                or n_stalled == _EARLY_STOPPING_ROUNDS
            ):
                return best_assignments
            assignments = next_assignments


def _run_sweep(
    join_out_edges: Callable[[DataFrame], DataFrame],
    assignments: DataFrame,
    total_weight: int,
    sweep: int,
    movable_percent: int,
    n_partitions: int,
) -> DataFrame:
    """Run one sweep, in which every node compares its community with those of its neighbours.

    In units of edge weight, ``gained`` is the gain of a node's current assignment over being a
    singleton, and ``promised`` is the additional gain of its best move if no other node moved.

    Messages sent along the edges are shuffled once, by node, then summed and compared in the same
    task. Messages to a high-degree node are salted by community, and only the best candidate per
    salt value reaches the final aggregation.
    """
    volumes = assignments.groupBy("leader").agg(expr("sum(degree) AS volume"))
    nodes_with_volume = lookup(assignments, volumes, "leader")
    messages = join_out_edges(nodes_with_volume.selectExpr("node", "leader", "volume"))
    candidates = (
        messages.selectExpr(
            "target AS node", "degree", "leader", "volume", "weight", "0 AS own"
        )
        .union(
            nodes_with_volume.selectExpr(
                "node", "degree", "leader", "volume", "0L", "1"
            )
        )
        .selectExpr(
            "*", f"pmod(hash(leader), degree DIV {_DEGREE_PER_TASK} + 1) AS part"
        )
        .repartition(n_partitions, "node", "part")
        .groupBy("node", "part", "degree", "leader", "volume")
        .agg(expr("sum(weight) AS weight"), expr("max(own) AS own"))
    )
    # In the first sweep every node is a singleton. All can move at once without swapping, provided
    # each moves only to a higher-volume community, with ties broken by id.
    if not sweep:
        candidates = candidates.where(
            "volume > degree OR volume = degree AND leader <= node"
        )
    gain = f"(weight - double(degree) * (volume - own * degree) / {total_weight})"
    is_frozen = (
        f"{sweep} > 0 AND pmod(xxhash64({sweep}, node), 100) >= {movable_percent}"
    )
    return (
        candidates.groupBy("node", "part")
        .agg(
            expr(
                f"max(struct({gain} AS gain, own, xxhash64(node, leader), leader)) AS best"
            ),
            expr(
                f"max(if(own = 1, struct({gain} AS gain, degree, leader), NULL)) AS present"
            ),
        )
        .groupBy("node")
        .agg(expr("max(best) AS best"), expr("max(present) AS present"))
        .selectExpr(
            "node",
            "present.degree",
            f"if({is_frozen}, present.leader, best.leader) AS leader",
            "CAST(present.gain AS decimal(18, 3)) AS gained",
            "CAST(best.gain - present.gain AS decimal(18, 3)) AS promised",
        )
    )
