"""Store the 31 typed tables as Parquet tables in a Spark catalog namespace."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.types import StructField

from bibliolake.functions.text import quoted
from bibliolake.model.layouts import LAYOUTS, Field
from bibliolake.runtime.drafts import StagedCommits
from bibliolake.runtime.journal import Journal
from bibliolake.runtime.parallel import map_concurrently
from bibliolake.runtime.storage import Storage

BATCH_COLUMN = "load_batch"

_TEMP_TABLE_PREFIX = "writing_buckets_"

# Parquet tables ignore NOT NULL. The loader enforces the constraint, and this column comment
# documents it.
_REQUIRED_MARKER = "required"


def is_required(column: StructField) -> bool:
    """Return whether a stored column is marked as required, meaning loads never leave it null."""
    return column.metadata.get("comment") == _REQUIRED_MARKER


def _column_ddl(field: Field) -> str:
    comment = f" COMMENT '{_REQUIRED_MARKER}'" if field.required else ""
    return f"{field.name} {field.kind.spark_type}{comment}"


def identifier(name: str) -> str:
    """Quote and escape a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """A catalog namespace, such as ``scholarly`` or ``main.scholarly``, and its tables."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.namespace = namespace
        self._sql_name = ".".join(map(identifier, namespace.split(".")))

    def create_namespace(self, location: str | None = None) -> Warehouse:
        """Create the namespace if it does not exist, at ``location`` or the catalog's default.

        Existing table folders at that location are registered, so tables can be recovered when the
        catalog does not persist across sessions, as with Spark's default in-memory catalog.
        """
        if self.spark.catalog.databaseExists(self._sql_name):
            return self
        statement = f"CREATE NAMESPACE IF NOT EXISTS {self._sql_name}"
        if location:
            statement += (
                f" LOCATION {quoted(Storage(self.spark, location).qualified(location))}"
            )
        self.spark.sql(statement)
        for entry in self._storage.entries(self.location):
            if entry.is_folder and entry.name in LAYOUTS:
                self._create_table(
                    entry.name, self.is_batched, f"LOCATION {quoted(entry.path)}"
                )
                if self.is_batched:
                    self.spark.catalog.recoverPartitions(self.full_name(entry.name))
        return self

    def create_tables(
        self,
        names: Iterable[str] = LAYOUTS,
        batched: bool = False,
        n_buckets: int | None = None,
    ) -> Warehouse:
        """Create the namespace and any missing tables, leaving the new tables empty.

        ``batched`` tables are partitioned by an extra column, `BATCH_COLUMN`, which lets
        `replace_batch` retry an interrupted write without duplicating rows. A namespace cannot mix
        batched and unbatched tables.

        With ``n_buckets``, all tables are bucketed and sorted by their first column, so a root
        table joins its children without a shuffle. Bucketing is fixed when the namespace's first
        tables are created and applies to all later jobs. Each write adds about one file per bucket.
        """
        existing = set(self.create_namespace().table_names()) & set(LAYOUTS)
        if existing and batched != self.is_batched:
            kind = "batched" if self.is_batched else "not batched"
            raise ValueError(
                f"the tables of {self.namespace} are {kind}; use another namespace"
            )
        if n_buckets and n_buckets != self.n_buckets:
            if existing or self.n_buckets:
                raise ValueError(
                    f"{self.namespace} was not created with {n_buckets} buckets"
                )
            self._storage.write_text(self._buckets_file, str(n_buckets))
        if batched:
            self._storage.make_folder(self._journal_folder)
        missing = [name for name in names if name not in existing]
        map_concurrently(
            self.spark, lambda name: self._create_table(name, batched), missing
        )
        return self

    @property
    def is_batched(self) -> bool:
        return self._storage.exists(self._journal_folder)

    @property
    def n_buckets(self) -> int | None:
        """The number of buckets per table, or None if the tables are not bucketed."""
        path = self._buckets_file
        return (
            int(self._storage.read_text(path)) if self._storage.exists(path) else None
        )

    @property
    def salvages(self) -> StagedCommits:
        """The staged commits that append rows salvaged from rejected files."""
        return StagedCommits(self.spark, self.location, f"{self.location}/_salvages")

    def finish_salvage(self) -> None:
        """Publish the remaining rows of a salvage that was interrupted after it was committed."""
        for name in LAYOUTS.keys() & self.salvages.recover():
            self.refresh(name)

    def forget_salvages(self, names: Iterable[str]) -> None:
        """Record that tables are being overwritten, so their files can be salvaged again."""
        if (journal := self.salvages.journal).numbers():
            self.finish_salvage()
            journal.append({"replaced_tables": list(names)})

    @property
    def journal(self) -> Journal:
        """The journal of completed batches."""
        return Journal(self.spark, self._journal_folder)

    @cached_property
    def location(self) -> str:
        """The namespace's folder. Jobs store their journals and reports alongside its tables."""
        metadata = dict(
            self.spark.sql(f"DESCRIBE NAMESPACE {self._sql_name}").collect()
        )
        return metadata["Location"]

    def full_name(self, name: str) -> str:
        return f"{self._sql_name}.{identifier(name)}"

    def table_names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {self._sql_name}").collect()
        names = (table.tableName for table in tables if not table.isTemporary)
        return [name for name in names if not name.startswith(_TEMP_TABLE_PREFIX)]

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.full_name(name))

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables in the namespace, keyed by name."""
        names = self.table_names()
        return dict(zip(names, map_concurrently(self.spark, self.table, names)))

    def append(self, name: str, df: DataFrame) -> None:
        self._by_bucket(df).write.insertInto(self.full_name(name))

    def replace(self, name: str, df: DataFrame) -> None:
        self._by_bucket(df).write.insertInto(self.full_name(name), overwrite=True)

    def create_as(self, name: str, df: DataFrame, *metrics: Column) -> dict[str, Any]:
        """Create a table from ``df`` with the namespace's layout and return observed ``metrics``."""
        partition_columns = [BATCH_COLUMN] if BATCH_COLUMN in df.columns else None
        observation = Observation()
        writer = self._writer(name, self._by_bucket(df).observe(observation, *metrics))
        writer.saveAsTable(
            self.full_name(name), "parquet", partitionBy=partition_columns
        )
        return observation.get

    def write_files(self, name: str, df: DataFrame, folder: str) -> None:
        """Overwrite ``folder`` with ``df`` as Parquet files that match the table's bucketing."""
        if not self.n_buckets:
            df.write.mode("overwrite").parquet(folder)
            return
        # Spark only supports bucketed writes to tables. Dropping an external table keeps its files.
        temp_table = self.full_name(f"{_TEMP_TABLE_PREFIX}{uuid.uuid4().hex}")
        try:
            writer = self._writer(name, self._by_bucket(df))
            writer.saveAsTable(temp_table, "parquet", "overwrite", path=folder)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")

    def refresh(self, name: str) -> None:
        """Refresh cached metadata to pick up files written directly to a table's folder."""
        self.spark.catalog.refreshTable(self.full_name(name))

    def replace_batch(self, name: str, df: DataFrame, batch: int) -> None:
        """Overwrite one batch partition of a batched table with ``df``.

        The partition folder is written directly. An insert would share a staging folder with all
        other batches and commit any files left there by a killed run along with its own.
        """
        folder = self._batch_folder(name, batch)
        self.write_files(name, df, folder)
        partition = f"PARTITION ({BATCH_COLUMN} = {batch}) LOCATION {quoted(folder)}"
        self.spark.sql(
            f"ALTER TABLE {self.full_name(name)} ADD IF NOT EXISTS {partition}"
        )

    def has_batch(self, name: str, batch: int) -> bool:
        """Return whether a batch's folder exists, even if its partition is not in the catalog."""
        return self._storage.exists(self._batch_folder(name, batch))

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by bucket. Rows with a skewed id are still written by multiple tasks."""
        if not (n_buckets := self.n_buckets):
            return df
        bucketed_df = df.selectExpr(
            "*", f"pmod(hash({df.columns[0]}), {n_buckets}) AS _bucket"
        )
        return bucketed_df.hint("rebalance", "_bucket").drop("_bucket")

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        if name not in LAYOUTS or not (n_buckets := self.n_buckets):
            return df.write
        key = LAYOUTS[name].parent_column
        return df.write.bucketBy(n_buckets, key).sortBy(key)

    @property
    def _buckets_file(self) -> str:
        return f"{self.location}/_n_buckets"

    def _batch_folder(self, name: str, batch: int) -> str:
        return f"{self.location}/{name}/{BATCH_COLUMN}={batch}"

    @cached_property
    def _storage(self) -> Storage:
        return Storage(self.spark, self.location)

    @property
    def _journal_folder(self) -> str:
        return f"{self.location}/_load_journal"

    def _create_table(
        self, name: str, batched: bool, location_clause: str = ""
    ) -> None:
        columns = ", ".join(map(_column_ddl, LAYOUTS[name].columns))
        partition_clause = f"PARTITIONED BY ({BATCH_COLUMN} bigint)" if batched else ""
        key = LAYOUTS[name].parent_column
        n_buckets = self.n_buckets
        bucket_clause = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS"
        )
        clauses = f"USING parquet {partition_clause} {bucket_clause if n_buckets else ''} {location_clause}"
        self.spark.sql(f"CREATE TABLE {self.full_name(name)} ({columns}) {clauses}")
