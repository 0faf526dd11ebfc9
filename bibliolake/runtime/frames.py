"""Small helpers for building and sizing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_RECORDS_PER_TASK = 10_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a metadata DataFrame, such as a file list, that can be read without Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the size of the source tables of ``rows``; very large if Spark has no statistics."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes; negative if it is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to plan for.

    The current core count is not enough, as dynamic allocation may not have scaled up yet.
    """
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))


def get_task_parallelism(spark: SparkSession) -> int:
    """Return the number of concurrent tasks: one per core, unless dynamic allocation is enabled."""
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return (
        get_target_parallelism(spark)
        if dynamic_allocation
        else spark.sparkContext.defaultParallelism
    )


def coalesce_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce stored or cached ``rows`` by row count to avoid writing many small files."""
    return rows.coalesce(n_rows // _RECORDS_PER_TASK + 1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
