"""Run independent Spark actions concurrently, so that jobs on small tables do not queue up."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to items concurrently. Wait for all, then raise the first error, if any."""
    # Each worker thread inherits its own copy of the caller's job group, scheduler pool and tags.
    initializers = [
        inheritable_thread_target(spark)(lambda: None)
        for _ in range(MAX_CONCURRENT_ACTIONS)
    ]
    with ThreadPoolExecutor(
        MAX_CONCURRENT_ACTIONS, initializer=lambda: initializers.pop()()
    ) as pool:
        futures = [pool.submit(action, item) for item in items]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables concurrently using `map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
