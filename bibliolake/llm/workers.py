"""Helpers for running Arrow code in Spark tasks on slices of bounded size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from bibliolake.llm.arrays import slice_by_size
from bibliolake.runtime.scratch import create_scratch_dir
from bibliolake.runtime.storage import Storage

_PACKAGE_DIR = Path(__file__).parents[1]
_SHIP_LOCK = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in Python workers, once per application.

    Does nothing if the library was imported from an archive, as with ``--py-files``, because the
    workers already have it.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        path = f"{create_scratch_dir(spark, 'code')}/{_PACKAGE_DIR.name}-workers.zip"
        Storage(spark, path).write_bytes(path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a few megabytes.

    ``func`` is broadcast, so each worker deserialises its model once and reuses its caches across
    tasks. The UDF is marked non-deterministic only to stop Spark from evaluating it twice, once for
    a filter and again for the projection.
    """
    ship_library(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(batch):
                yield broadcast_func.value(batch[row_slice])
                # Arrow's memory pool would otherwise retain its peak allocation, even when idle.
                pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type).asNondeterministic()
