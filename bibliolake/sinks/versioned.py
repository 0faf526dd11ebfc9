"""Parquet tables committed atomically in numbered steps, such as merges or streaming batches.

Step ``n`` writes to ``<table>/step=<n>`` and then commits to a journal. Readers see only committed
steps, and retrying an uncommitted step overwrites its partial output. Nothing is deleted: folders
below a table's `VersionedTables.first_step` can be removed once no query is reading them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bibliolake.operators.versions import max_row_per_key
from bibliolake.runtime.frames import create_literal_df
from bibliolake.runtime.journal import Journal
from bibliolake.runtime.parallel import map_concurrently
from bibliolake.runtime.storage import literal_path
from bibliolake.sinks.keyed_lookup import prune_by_keys, write_buckets

# An upserted table is compacted into a single step once it spans this many steps.
MAX_UPSERT_STEPS = 16

# A table upserted by a string key and this column is bucketed for point lookups on that key.
BUCKET_COLUMN = "bucket"

# Approximate size of the row group scanned to look up one key.
_SCAN_BYTES_PER_KEY = 64 << 10


@dataclass(frozen=True)
class TableChange:
    """Rows to append to a table or, with ``replaces_all``, to overwrite it with.

    If the rows have a `BUCKET_COLUMN`, ``lookup_key`` names the column it is derived from.
    """

    rows: DataFrame
    replaces_all: bool = False
    lookup_key: str | None = None


class VersionedTables:
    """A snapshot of the tables in a folder, as of when it was opened or last committed to."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._journal = Journal(spark, f"{folder}/_journal")
        self._state = self._journal.latest() or {"step": -1, "tables": {}}

    @property
    def last_step(self) -> int:
        """The number of the last committed step, or -1 if there is none."""
        return self._state["step"]

    @property
    def is_new(self) -> bool:
        return self.last_step < 0

    def declare(self, changes: Mapping[str, TableChange]) -> None:
        """Register the schemas in ``changes`` so the tables read as empty before the first step."""
        if not self._state["tables"]:
            self._record(-1, changes)

    def first_step(self, name: str) -> int:
        return self._state["tables"][name]["first_step"]

    def rows(self, name: str) -> DataFrame:
        """Return all rows of a table, each with the ``step`` that wrote it."""
        if name not in self._state["tables"]:
            raise LookupError(f"no table {name} has been committed to {self._folder}")
        schema = StructType.fromJson(self._state["tables"][name]["schema"]).add(
            "step", "long"
        )
        if self.is_new:
            return create_literal_df(self._spark, [], schema.toDDL())
        table_path = f"{self._folder}/{name}"
        steps = range(self.first_step(name), self.last_step + 1)
        paths = (literal_path(f"{table_path}/step={step}") for step in steps)
        return (
            self._spark.read.schema(schema)
            .option("basePath", table_path)
            .parquet(*paths)
        )

    def current(
        self, name: str, keys: Sequence[str], among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key of an upserted table, optionally only for keys in ``among``.

        If `BUCKET_COLUMN` is the second key, the scan is pruned to the buckets in ``among``. If the
        keys are few relative to the table size, it is further pruned to their row groups.
        """
        df = self.rows(name)
        if among is not None and BUCKET_COLUMN in keys:
            df = prune_by_keys(df, among, keys[0], _SCAN_BYTES_PER_KEY)
        if among is not None:
            df = df.join(among.select(*keys), list(keys), "left_semi")
        if self.first_step(name) == self.last_step:
            return df
        return max_row_per_key(df, keys, "step")

    def upsert(self, name: str, keys: Sequence[str], df: DataFrame) -> TableChange:
        """Build the change that upserts ``df`` by ``keys``.

        Unless compaction is due, only ``df`` is written, so cost scales with the size of the change
        rather than the table.
        """
        lookup_key = keys[0] if BUCKET_COLUMN in keys else None
        if self.is_new or self.last_step - self.first_step(name) + 1 < MAX_UPSERT_STEPS:
            return TableChange(df, False, lookup_key)
        combined_df = self.rows(name).unionByName(
            df.selectExpr("*", f"{self.last_step + 1}L AS step")
        )
        return TableChange(
            max_row_per_key(combined_df, keys, "step").select(*df.columns),
            True,
            lookup_key,
        )

    def commit(self, changes: Mapping[str, TableChange]) -> None:
        """Commit one change for every table in the folder as the next step."""
        step = self.last_step + 1
        if not self.is_new and set(changes) != set(self._state["tables"]):
            raise ValueError(
                f"a step must change exactly {sorted(self._state['tables'])}"
            )

        def write_table(name: str) -> None:
            df = changes[name].rows
            folder = f"{self._folder}/{name}/step={step}"
            if key := changes[name].lookup_key:
                write_buckets(df, key, folder)
            else:
                df.write.option("partitionOverwriteMode", "static").parquet(
                    folder, "overwrite"
                )

        map_concurrently(self._spark, write_table, changes)
        self._record(step, changes)

    def _record(self, step: int, changes: Mapping[str, TableChange]) -> None:
        tables = {
            name: {
                "first_step": (
                    step
                    if self.is_new or change.replaces_all
                    else self.first_step(name)
                ),
                "schema": change.rows.schema.jsonValue(),
            }
            for name, change in changes.items()
        }
        self._journal.record(step, {"step": step, "tables": tables})
        self._state = {"step": step, "tables": tables}
