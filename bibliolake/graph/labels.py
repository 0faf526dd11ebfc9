"""Node labelling helpers shared by the graph contraction algorithms.

A *level* is a table that maps each ``node`` to the representative (``leader``) it is merged into.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bibliolake.operators.skew import lookup
from bibliolake.runtime.scratch import stage


def with_node_ids(df: DataFrame, key: str) -> DataFrame:
    """Add ``node``, a deterministic numeric id for each unique ``key``.

    Integers are much cheaper to shuffle and compare than strings. The id combines the upper bits
    of the key's hash with the key's rank among those sharing these bits, which resolves collisions.
    """
    upper_hash = f"shiftright(xxhash64({key}), 16)"
    rank = f"row_number() OVER (PARTITION BY {upper_hash} ORDER BY {key})"
    return df.selectExpr("*", f"shiftleft({upper_hash}, 16) + {rank} AS node")


def relabel_nodes(df: DataFrame, level: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their representatives, keeping unmapped nodes as is."""
    joined = df
    for column in columns:
        joined = lookup(joined, level.toDF(column, f"new_{column}"), column, "left", df)
    return joined.selectExpr(
        *(f"coalesce(new_{c}, {c}) AS {c}" if c in columns else c for c in df.columns)
    )


def compose_levels(levels: Sequence[DataFrame]) -> DataFrame:
    """Map each node of the first level to its final representative after applying all levels."""
    labels = levels[-1]
    for level in reversed(levels[:-1]):
        labels = relabel_nodes(level, labels, "leader")
    return labels


def label_groups_by_min_node(labels: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum node (``smallest``) and ``size`` of its group."""
    labels = stage(labels)
    groups = labels.groupBy("leader").agg(
        expr("min(node) AS smallest"), expr("count(*) AS size")
    )
    return lookup(labels, groups, "leader").drop("leader")
