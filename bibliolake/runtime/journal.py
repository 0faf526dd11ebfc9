"""A durable commit log of the steps that a job has completed."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from bibliolake.runtime.storage import Storage


class Journal:
    """A single-writer commit log, stored as a directory of numbered JSON entries.

    A job writes a step's output before its journal entry. Output without an entry is uncommitted:
    a retry of that step gets the same number and overwrites it.
    """

    def __init__(self, spark: SparkSession, journal_dir: str):
        self._storage = Storage(spark, journal_dir)
        self._folder = journal_dir

    def numbers(self) -> list[int]:
        """Return the sequence numbers of the completed steps in ascending order."""
        names = (entry.name for entry in self._storage.entries(self._folder))
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def entry(self, number: int) -> dict[str, Any]:
        return json.loads(self._storage.read_text(self._path(number)))

    def entries(self) -> list[dict[str, Any]]:
        return [self.entry(number) for number in self.numbers()]

    def latest(self) -> dict[str, Any] | None:
        numbers = self.numbers()
        return self.entry(numbers[-1]) if numbers else None

    def record(self, number: int, entry: dict[str, Any]) -> None:
        self._storage.write_text(self._path(number), json.dumps(entry))

    def append(self, entry: dict[str, Any]) -> None:
        self.record(self.next_number(), entry)

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:08d}.json"
