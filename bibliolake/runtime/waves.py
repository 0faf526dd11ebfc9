"""Split a long file list into batches (waves) to limit scratch space and the cost of a retry."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Protocol, TypeVar

from pyspark.sql import SparkSession

from bibliolake.runtime.frames import get_target_parallelism

WAVE_BYTES_PER_TASK = 1 << 30


class HasSize(Protocol):
    @property
    def size(self) -> int: ...


Item = TypeVar("Item", bound=HasSize)


def split_into_waves(
    spark: SparkSession, items: Iterable[Item], wave_bytes: int | None = None
) -> list[list[Item]]:
    """Batch ``items`` in order, starting a new wave once the current one reaches ``wave_bytes``."""
    target_bytes = wave_bytes or WAVE_BYTES_PER_TASK * get_target_parallelism(spark)
    waves, current_bytes = [], target_bytes
    for item in items:
        if current_bytes >= target_bytes:
            waves.append([])
            current_bytes = 0
        waves[-1].append(item)
        current_bytes += item.size
    return waves
