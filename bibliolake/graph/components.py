"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bibliolake.graph.edges import symmetrize_edges, simplify_edges
from bibliolake.graph.labels import (
    compose_levels,
    label_groups_by_min_node,
    relabel_nodes,
)
from bibliolake.runtime.scratch import stage, stage_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (minimum node id) and ``size`` for each non-isolated node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node
    into a pseudo-randomly chosen neighbour. This removes a constant fraction of the nodes, so
    iterations get cheaper and their number is logarithmic in the component size, even for a long
    chain. The first iteration picks the minimum neighbour instead. Callers link a group as a star
    centred on its minimum node, and this collapses such stars in a single pass.
    """
    edges, n_edges = stage_with_count(simplify_edges(edges))
    levels = []
    while n_edges:
        level = _pick_representatives(edges, seed=len(levels))
        levels.append(level)
        edges, n_edges = stage_with_count(
            simplify_edges(relabel_nodes(edges, level, "source", "target"))
        )
    labels = compose_levels(levels) if levels else edges.toDF("node", "leader")
    return label_groups_by_min_node(labels).toDF("node", "component", "size")


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours.

    Seed 0 orders by node id instead. One round of pointer jumping is applied to the result.
    """

    def build_sort_key(column: str) -> str:
        return f"struct({f'xxhash64({seed}, {column})' if seed else 0} AS lot, {column} AS node)"

    representatives = stage(
        symmetrize_edges(edges)
        .groupBy("source")
        .agg(
            expr(
                f"least(min({build_sort_key('target')}), {build_sort_key('source')}).node AS leader"
            )
        )
        .toDF("node", "leader")
    )
    return relabel_nodes(representatives, representatives, "leader")
