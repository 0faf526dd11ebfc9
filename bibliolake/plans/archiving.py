"""Convert raw input data between gzip files and archive tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession

from bibliolake.model.entities import ENTITIES, Entity
from bibliolake.runtime.frames import union_all
from bibliolake.runtime.parallel import map_concurrently
from bibliolake.runtime.scratch import computed_once
from bibliolake.sinks.text_files import write_text_files
from bibliolake.sources.archive import Archive
from bibliolake.sources.snapshot import (
    SnapshotFile,
    list_snapshot_files,
    renumber_lines,
    read_snapshot,
)


def write_lines(spark: SparkSession, files: Sequence[SnapshotFile], path: str) -> None:
    """Write all lines of the snapshot files, even malformed ones, to an archive table at ``path``."""
    input_bytes = sum(file.size for file in files)
    with computed_once(read_snapshot(spark, files), input_bytes) as lines:
        numbered_lines = renumber_lines(lines, lines, len(files))
        output_df = numbered_lines.select("file_path", "line_no", "folder_date", "line")
        output_df.write.mode("overwrite").parquet(path, compression="zstd")


def archive_snapshot(spark: SparkSession, snapshot_dir: str, archive_dir: str) -> None:
    """Overwrite the archive's six raw line tables with the lines of a snapshot."""
    archive = Archive(spark, archive_dir)

    def archive_entity(entity: Entity) -> None:
        write_lines(
            spark,
            list_snapshot_files(spark, snapshot_dir, entity),
            archive.lines_path(entity),
        )

    map_concurrently(spark, archive_entity, ENTITIES.values())


def unpack_snapshot(
    spark: SparkSession,
    archive_dir: str,
    snapshot_dir: str,
    entities: Iterable[Entity] = ENTITIES.values(),
    *,
    with_stray_files: bool = False,
) -> None:
    """Recreate the original snapshot files from the archived lines of ``entities``."""
    archive = Archive(spark, archive_dir)
    tables = [archive.lines(entity).drop("folder_date") for entity in entities]
    if with_stray_files:
        tables.append(archive.stray_lines())
    write_text_files(union_all(tables), snapshot_dir)


def unpack_csv(
    spark: SparkSession, archive_dir: str, csv_dir: str, table: str = "csv_records"
) -> None:
    """Recreate the original CSV files from the archived CSV records."""
    records = Archive(spark, archive_dir).csv_records(table)
    write_text_files(records.toDF("file_path", "line_no", "line"), csv_dir)
