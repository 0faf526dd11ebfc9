"""Edge normalisation, partitioning and caching for iterative graph algorithms."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bibliolake.operators.skew import KeySalter
from bibliolake.runtime.frames import shuffle_partitions
from bibliolake.runtime.scratch import stage_with_count

_EDGES_PER_PARTITION = 50_000


def simplify_edges(edges: DataFrame) -> DataFrame:
    """Return ``edges`` as deduplicated, undirected edges without self-loops."""
    return (
        edges.where("source != target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )


def estimate_edge_partitions(spark: SparkSession, n_edges: int) -> int:
    """Return the partition count for ``n_edges`` rows, capped at the shuffle partition count."""
    return min(shuffle_partitions(spark), n_edges // _EDGES_PER_PARTITION + 1)


@contextmanager
def held_edges(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache ``edges`` and yield a function that joins ``node`` rows to their outgoing edges.

    The cache is partitioned and sorted by ``source``, so each iteration shuffles only the nodes.
    High-degree nodes are salted to spread their edges across partitions. The edges are staged
    first, so lost cache partitions are recomputed from the staged table.
    """
    staged_edges, n_edges = stage_with_count(edges)
    salter = KeySalter(staged_edges, ["source"])
    cached_edges = (
        salter.spread(staged_edges)
        .repartition(
            estimate_edge_partitions(edges.sparkSession, n_edges), *salter.join_keys
        )
        .sortWithinPartitions(*salter.join_keys)
        .persist()
    )

    def join_out_edges(nodes: DataFrame) -> DataFrame:
        sources = salter.copied(nodes.withColumnRenamed("node", "source"))
        return cached_edges.join(sources, salter.join_keys)

    try:
        yield join_out_edges
    finally:
        cached_edges.unpersist()
