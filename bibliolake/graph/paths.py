"""Reachability and unweighted shortest paths, with no depth limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bibliolake.graph.edges import held_edges
from bibliolake.operators.skew import lookup
from bibliolake.runtime.scratch import StagedIterations, stage_measured


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return each ``source``, every other ``target`` reachable from it, and the minimum ``hops``.

    Intended for hierarchies, where the closure is not much larger than the input. Each iteration
    joins the longest paths to all known paths, doubling the depth covered. Cycles are supported.
    """
    paths = (
        edges.where("source != target")
        .selectExpr("source", "target", "1 AS hops")
        .distinct()
    )
    depth = 1
    while True:
        paths, metrics = stage_measured(paths, longest="max(hops)")
        if (metrics["longest"] or 0) < depth:
            return paths
        longest_paths = paths.where(f"hops = {depth}").selectExpr(
            "source", "target AS middle"
        )
        extended_paths = lookup(
            longest_paths, paths.withColumnRenamed("source", "middle"), "middle"
        )
        paths = (
            extended_paths.where("source != target")
            .selectExpr("source", "target", f"hops + {depth} AS hops")
            .unionByName(paths)
            .groupBy("source", "target")
            .agg(expr("min(hops) AS hops"))
        )
        depth *= 2


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``origins`` with its ``hops`` and nearest ``origin``.

    Ties go to the smallest origin id. This is a multi-source breadth-first search in which each
    iteration joins only the current frontier to the edges.
    """
    frontiers = StagedIterations(edges.sparkSession)
    initial_frontier = origins.selectExpr("node", "node AS origin")
    frontier, frontier_size = frontiers.add(initial_frontier, "count(*)")
    with held_edges(edges) as join_out_edges:
        while frontier_size:
            next_frontier = (
                join_out_edges(frontier)
                .groupBy(expr("target AS node"))
                .agg(expr("min(origin) AS origin"))
                .join(frontiers.all_steps(), "node", "left_anti")
            )
            frontier, frontier_size = frontiers.add(next_frontier, "count(*)")
    return frontiers.all_steps().selectExpr("node", "int(step) AS hops", "origin")
