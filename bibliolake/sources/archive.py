"""Read an archive: the raw lines of a snapshot, stored as Parquet tables.

Gzip files are neither splittable nor seekable, so jobs that read a snapshot more than once are
faster on a Parquet copy of its lines. An archive is a folder containing these tables:

``<entity>_lines.parquet``
    ``work_lines``, ``author_lines`` and so on: one row per line of a snapshot's data files.
``stray_lines.parquet``
    The lines of the snapshot's other files, such as manifests.
``csv_records.parquet``
    One row per record of a CSV export, including headers.
``migrated_records.parquet``
    The same for a second export, taken after the tables were migrated.
``lookup_keys.parquet``
    The ids requested by users.
``merged_ids.parquet``
    The ids that a later release reports as merged into other ids or deleted.

A job requires only the tables it reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bibliolake.model.entities import ENTITIES, Entity
from bibliolake.model.layouts import LAYOUTS
from bibliolake.operators.records import parse_records
from bibliolake.operators.unnest import flatten_to_typed_rows
from bibliolake.operators.versions import kept_records
from bibliolake.runtime.frames import union_all
from bibliolake.runtime.scratch import read_parquet
from bibliolake.runtime.storage import Storage

LINES_SCHEMA = "file_path string, line_no bigint, folder_date date, line string"


class Archive:
    """Reader for the tables in an archive folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def lines_path(self, entity: Entity) -> str:
        return self.path(f"{entity.singular}_lines")

    def size(self, entity: Entity) -> int:
        """Return the size in bytes of an entity's lines table."""
        return Storage(self.spark, self.folder).size(self.lines_path(entity))

    def lines(self, entity: Entity) -> DataFrame:
        return read_parquet(self.spark, LINES_SCHEMA, self.lines_path(entity)).drop(
            "batch"
        )

    def mixed_lines(self, entities: Iterable[Entity]) -> DataFrame:
        """Union the lines of several entities, adding an ``entity`` column."""
        return union_all(
            self.lines(e).selectExpr(f"'{e.name}' AS entity", "*") for e in entities
        )

    def records(self, entity: Entity, keys: Sequence[str] | None = None) -> DataFrame:
        """Parse all records of an entity, extracting ``id`` and the top-level ``keys``."""
        return parse_records(self.lines(entity), entity, keys)

    def kept_records(
        self, entity: Entity, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the records that are loaded into the entity's tables."""
        return kept_records(self.records(entity, keys), entity)

    def table(self, name: str) -> DataFrame:
        """Flatten records into one of the 31 typed tables, parsing only the keys it needs."""
        layout = LAYOUTS[name]
        return flatten_to_typed_rows(
            self.kept_records(ENTITIES[layout.entity], layout.record_keys), layout
        )

    def stray_lines(self) -> DataFrame:
        schema = "file_path string, line_no bigint, line string"
        return read_parquet(self.spark, schema, self.path("stray_lines"))

    def csv_records(self, table: str = "csv_records") -> DataFrame:
        schema = "file_name string, record_no bigint, csv_text string"
        return read_parquet(self.spark, schema, self.path(table))

    def lookup_keys(self) -> DataFrame:
        schema = "request_id bigint, entity_id string"
        return read_parquet(self.spark, schema, self.path("lookup_keys"))

    def merged_ids(self) -> DataFrame:
        schema = "entity string, id string, merged_into_id string, merge_date date"
        return read_parquet(self.spark, schema, self.path("merged_ids"))
