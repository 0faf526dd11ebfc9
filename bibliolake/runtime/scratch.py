"""Materialize intermediate results so that they survive executor loss.

Everything is written under the shared directory set by ``spark.checkpoint.dir``. Parquet is used
rather than ``DataFrame.checkpoint`` because it allows column pruning in later steps and gives the
optimizer accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from bibliolake.runtime.storage import ManagedDirectory, Storage, literal_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Maximum compressed input per core for which a reused result is cached instead of written out.
CACHE_BYTES_PER_CORE = 16 << 20

# Minimum compressed input that justifies a separate task and output file.
_BYTES_PER_TASK = 4 << 20


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    It must be configured, except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bibliolake-"))
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, label: str) -> ManagedDirectory:
    """Create a shared directory that is deleted when its ``with`` block exits."""
    root = get_scratch_root(spark)
    storage = Storage(spark, root)
    return storage.new_folder(storage.qualified(root), label)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a shared directory that is deleted when the application exits."""
    return create_temp_dir(spark, label).remove_at_exit()


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet directories with an explicit schema to skip schema inference from footers."""
    return spark.read.schema(schema).parquet(*map(literal_path, paths))


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return read_parquet(rows.sparkSession, rows.schema, path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in scratch storage and truncate their lineage."""
    return store(rows, f"{create_scratch_dir(rows.sparkSession, 'stage')}/rows")


def stage_measured(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `stage`, but also return SQL aggregates computed during the write."""
    return _write_with_metrics(
        rows, f"{create_scratch_dir(rows.sparkSession, 'stage')}/rows", aggregates
    )


def _write_with_metrics(
    rows: DataFrame, path: str, aggregates: Mapping[str, str]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metric_exprs = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return store(rows.observe(observation, *metric_exprs), path), observation.get


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `stage`, but also return the row count computed during the write."""
    staged_df, metrics = stage_measured(rows, n_rows="count(*)")
    return staged_df, metrics["n_rows"]


class StagedIterations:
    """Materialized results of each iteration of a loop, readable together in a single scan."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_scratch_dir(spark, "series")
        self._steps: list[DataFrame] = []

    def add(self, rows: DataFrame, aggregate: str) -> tuple[DataFrame, Any]:
        """Stage the next iteration and evaluate a SQL aggregate over its rows."""
        path = f"{self._folder}/step={len(self._steps)}"
        staged_df, metrics = _write_with_metrics(rows, path, {"value": aggregate})
        self._steps.append(staged_df)
        return staged_df, metrics["value"]

    def all_steps(self) -> DataFrame:
        """Return the rows of all iterations so far, with a zero-based ``step`` column."""
        return read_parquet(self._spark, self._steps[0].schema, self._folder)


@contextmanager
def computed_once(
    rows: DataFrame, input_bytes: int, *read_by: str
) -> Iterator[DataFrame]:
    """Materialize ``rows`` for reuse by the actions in a ``with`` block.

    ``input_bytes`` is the compressed size of the source data. A result that fits in memory is
    cached. A larger one is written to Parquet, because a cache that has spilled to disk is read in
    full by every action, with no column pruning. Data is partitioned or sorted by the ``read_by``
    columns, so filters on them can skip other rows.
    """
    spark = rows.sparkSession
    if input_bytes > CACHE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism:
        with create_temp_dir(spark, "shared") as temp_dir:
            rows.write.parquet(
                f"{temp_dir}/rows", partitionBy=list(read_by), compression="zstd"
            )
            yield read_parquet(spark, rows.schema, f"{temp_dir}/rows")
        return
    cached_df = rows.sortWithinPartitions(*read_by) if read_by else rows
    try:
        cached_df.persist().count()
        yield cached_df.coalesce(input_bytes // _BYTES_PER_TASK + 1)
    finally:
        cached_df.unpersist()
