"""Helpers for exercising large-scale code paths on small data and reading execution metrics."""

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pytest import MonkeyPatch

from bibliolake.operators import skew


def lower_scale_thresholds(patch: MonkeyPatch) -> None:
    """Lower the skew thresholds so that any key with at least three rows is a hot key."""
    patch.setattr(skew, "broadcast_limit", lambda _spark: -1)
    patch.setattr(skew, "HOT_SHARE_OF_PARTITION", 0)
    patch.setattr(skew, "LEAST_SAMPLED_ROWS", 3)


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def iter_plan_nodes(df: DataFrame) -> Iterator:
    """Yield the physical plan nodes of ``df``, using the final plan if it has been collected."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]


def list_exchanges(df: DataFrame) -> list[str]:
    """Return the names of the shuffle (``Exchange``) and broadcast nodes in the plan of ``df``."""
    return [
        node.nodeName() for node in iter_plan_nodes(df) if "Exchange" in node.nodeName()
    ]


def count_node_output_rows(df: DataFrame, node_name: str) -> int:
    """Sum the output rows of plan nodes prefixed with ``node_name``. Collect ``df`` first."""
    nodes = (
        node for node in iter_plan_nodes(df) if node.nodeName().startswith(node_name)
    )
    return sum(node.metrics().apply("numOutputRows").value() for node in nodes)


def measure_shuffle(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Collect ``df`` and return the total rows shuffled, or bytes if ``metric`` is ``dataSize``."""
    df.collect()
    nodes = (node for node in iter_plan_nodes(df) if node.nodeName() == "Exchange")
    return sum(node.metrics().apply(metric).value() for node in nodes)


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of ``df``."""
    partition_counts_df = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    return partition_counts_df.selectExpr("max(count) / sum(count)").first()[0]
