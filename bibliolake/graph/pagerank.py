"""PageRank with a fixed number of iterations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bibliolake.graph.edges import held_edges
from bibliolake.operators.skew import lookup
from bibliolake.runtime.scratch import StagedIterations


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each ``node`` and its ``score`` after power iteration from a uniform distribution.

    The score of dangling nodes is redistributed across all nodes, so scores sum to 1. ``edges`` is
    read twice, must be distinct and must only reference the given nodes.

    In each iteration every node receives the same base score, part of which later iterations
    propagate along the edges. It is therefore enough to propagate one unit of mass from every node
    for ``iterations`` steps, then weight each step by its base score. This is equivalent to
    updating all nodes in every iteration, but the frontier at step k only contains nodes at the
    end of a path of length k, and so shrinks quickly in a citation graph.
    """
    out_degrees = edges.groupBy("source").count()
    weighted_edges = lookup(edges, out_degrees, "source").selectExpr(
        "source", "target", f"{damping!r}D / count AS share"
    )
    frontiers = StagedIterations(nodes.sparkSession)
    mass_expr = "coalesce(sum(amount), 0)"
    frontier, *step_masses = frontiers.add(
        nodes.selectExpr("node", "1D AS amount"), mass_expr
    )
    with held_edges(weighted_edges) as join_out_edges:
        while len(step_masses) <= iterations and step_masses[-1]:
            by_target = join_out_edges(frontier).groupBy(expr("target AS node"))
            frontier, mass = frontiers.add(
                by_target.agg(expr("sum(amount * share) AS amount")), mass_expr
            )
            step_masses.append(mass)

    base_scores_sql = ", ".join(
        f"{base!r}D" for base in _compute_base_scores(step_masses, iterations)
    )
    score_expr = f"sum(amount * array({base_scores_sql})[int(step)]) AS score"
    return frontiers.all_steps().groupBy("node").agg(expr(score_expr))


def _compute_base_scores(step_masses: Sequence[float], iterations: int) -> list[float]:
    """Return each iteration's base score, latest first: the unpropagated mass per node."""
    n_nodes, *propagated_masses = step_masses
    base_scores: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            base * mass for base, mass in zip(base_scores, propagated_masses)
        )
        base_scores.insert(0, (1 - propagated) / max(n_nodes, 1))
    return base_scores
