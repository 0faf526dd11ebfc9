"""File I/O inside tasks, for formats that Spark's built-in readers and writers do not support.

Python workers cannot access Hadoop file systems, so they use Arrow's instead: a mounted directory,
HDFS, S3 or GCS.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Sequence
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from bibliolake.runtime.frames import create_literal_df, get_target_parallelism

# Opening or creating a file takes about as long as copying this many bytes.
_BYTES_PER_FILE = 1 << 20


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's objects by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def located(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, _, rest = path.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def assign_balanced_tasks(sizes: Sequence[int], n_tasks: int) -> list[int]:
    """Return a task ID per size, greedily assigning the largest first to the least loaded task."""
    load_heap = [(0, task_id) for task_id in range(n_tasks)]
    task_ids = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        load, task_ids[i] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[i], task_ids[i]))
    return task_ids


def distribute_files_by_size(
    spark: SparkSession, files: Sequence[tuple], schema: str, sizes: Sequence[int]
) -> DataFrame:
    """Return a DataFrame with one row per file and partitions balanced by total file size."""
    n_tasks = min(len(files), get_target_parallelism(spark))
    task_ids = assign_balanced_tasks(
        [_BYTES_PER_FILE + size for size in sizes], n_tasks
    )
    files_df = create_literal_df(
        spark, ((t, *file) for t, file in zip(task_ids, files)), f"task int, {schema}"
    )
    return files_df.repartitionById(n_tasks, "task").drop("task")


register_pickle_by_value(__name__)
