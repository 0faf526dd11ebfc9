"""Exactly-once file appends across multiple tables, with recovery after an interrupted job."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from bibliolake.runtime.journal import Journal
from bibliolake.runtime.storage import Storage


class StagedCommits:
    """Appends to the tables under ``tables_dir``, staged and journaled in ``staging_dir``.

    New data is written under `next_folder`, using the same layout as ``tables_dir``. The commit is
    recorded in the journal before any files are moved into the tables. Uncommitted data is
    overwritten by the next attempt, and `recover` finishes moving committed data.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, staging_dir: str):
        self.journal = Journal(spark, staging_dir)
        self._storage = Storage(spark, tables_dir)
        self._folder = tables_dir
        self._own_folder = staging_dir

    def next_folder(self) -> str:
        return f"{self._own_folder}/draft-{self.journal.next_number()}"

    def commit(self, entry: dict[str, Any], tables: list[str]) -> None:
        """Commit only the listed ``tables``, given as paths relative to the staged directory."""
        self.journal.append({**entry, "drafted": tables})
        self.recover()

    def recover(self) -> set[str]:
        """Publish the latest commit's remaining staged files and return the tables that changed."""
        changed_tables = set()
        for number in self.journal.numbers()[-1:]:
            for table in self.journal.entry(number).get("drafted", []):
                for file in self._storage.entries(
                    f"{self._own_folder}/draft-{number}/{table}"
                ):
                    if file.name.startswith("part-"):
                        self._storage.publish(
                            file.path, f"{self._folder}/{table}/{file.name}"
                        )
                        changed_tables.add(table)
        return changed_tables
