"""Snapshot source: gzip JSON Lines files at ``data/<entity>/<folder>/<name>.gz``."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from bibliolake.model.entities import Entity
from bibliolake.runtime.frames import create_literal_df
from bibliolake.runtime.parallel import map_concurrently
from bibliolake.runtime.scratch import create_scratch_dir
from bibliolake.runtime.storage import FileEntry, Storage
from bibliolake.runtime.task_files import distribute_files_by_size, located
from bibliolake.sources.text_files import read_text_files

# Maximum number of files for which a lookup table with one small row per file is broadcast.
_MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class SnapshotFile:
    """A data file. ``file_path`` is relative to the snapshot; ``shard`` is its rank by path."""

    entity: str
    file_path: str
    shard: int
    entry: FileEntry

    @property
    def size(self) -> int:
        return self.entry.size

    @property
    def folder_date(self) -> date | None:
        """The date parsed from a partition folder name such as ``updated_date=2023-06-08``."""
        try:
            return date.fromisoformat(self.file_path.split("/")[2].partition("=")[2])
        except ValueError:
            return None


def list_snapshot_files(
    spark: SparkSession, snapshot_dir: str, entity: Entity, file_cap: int = 0
) -> list[SnapshotFile]:
    """List an entity's data files in path order, limited to ``file_cap`` files (0 for no limit).

    Manifests, partial downloads, dotfiles and files at other depths are excluded. An entity may
    have no files, but a missing snapshot directory is an error.
    """
    if file_cap < 0:
        raise ValueError(f"file_cap must be 0 or more, not {file_cap}")
    storage = Storage(spark, snapshot_dir)
    if not storage.exists(snapshot_dir):
        raise FileNotFoundError(f"no snapshot at {snapshot_dir}")
    entries_by_path = {
        f"data/{entity.name}/{folder.name}/{file.name}": file
        for folder in storage.entries(f"{snapshot_dir}/data/{entity.name}")
        if folder.is_folder and not folder.name.startswith(".")
        for file in storage.entries(folder.path)
        if not file.is_folder
        and file.name.endswith(".gz")
        and not file.name.startswith(".")
    }
    paths = sorted(entries_by_path)[: file_cap or None]
    return [
        SnapshotFile(entity.name, path, shard, entries_by_path[path])
        for shard, path in enumerate(paths)
    ]


def snapshot_files_to_df(
    spark: SparkSession, files: Sequence[SnapshotFile]
) -> DataFrame:
    """Convert a file list to a DataFrame of ``file_path``, ``entity`` and ``shard``."""
    rows = [(file.file_path, file.entity, file.shard) for file in files]
    return create_literal_df(spark, rows, "file_path string, entity string, shard int")


def read_snapshot(spark: SparkSession, files: Sequence[SnapshotFile]) -> DataFrame:
    """Read each line as ``file_path``, ``shard``, ``folder_date``, ``line_no`` and ``line``.

    ``line_no`` only orders lines within a file; use `renumber_lines` to get actual line numbers.
    """

    def read_files(
        entries: Sequence[FileEntry], source_files: Sequence[SnapshotFile]
    ) -> DataFrame:
        labels = dict(
            zip(entries, ((f.file_path, f.shard, f.folder_date) for f in source_files))
        )
        return read_text_files(
            spark, labels, "file_path string, shard int, folder_date date"
        )

    hidden_files = [file for file in files if "/_" in file.file_path]
    visible_files = [file for file in files if "/_" not in file.file_path]
    lines_df = read_files([file.entry for file in visible_files], visible_files)
    return (
        lines_df.union(
            read_files(_copy_hidden_files(spark, hidden_files), hidden_files)
        )
        if hidden_files
        else lines_df
    )


def _copy_hidden_files(
    spark: SparkSession, files: Sequence[SnapshotFile]
) -> list[FileEntry]:
    """Copy files to scratch space, because Spark's readers skip names starting with an underscore.

    Files are copied on the executors. The driver is only used as a fallback for file systems that
    need Hadoop configuration or classes, which Python workers don't have.
    """
    scratch_dir = create_scratch_dir(spark, "renamed")
    storage = Storage(spark, scratch_dir)
    path_pairs = [
        (file.entry.path, f"{scratch_dir}/{i:09d}.gz") for i, file in enumerate(files)
    ]
    sizes = [file.size for file in files]
    failed_pairs = _copy_in_tasks(
        distribute_files_by_size(
            spark, path_pairs, "source string, target string", sizes
        )
    )
    map_concurrently(spark, lambda paths: storage.copy_in(*paths), failed_pairs)
    entries_by_name = {entry.name: entry for entry in storage.entries(scratch_dir)}
    return [entries_by_name[target.rpartition("/")[2]] for _, target in path_pairs]


def _copy_in_tasks(paths_df: DataFrame) -> list[tuple[str, str]]:
    """Copy each ``source`` to its ``target``, and return the pairs that Arrow failed to copy.

    Each file is written to a unique temporary path and then renamed, so tasks are safe to retry.
    The helpers are nested so that executors don't need this package installed.
    """

    def copy_file(source: str, target: str) -> None:
        (source_fs, source_path), (target_fs, target_path) = located(source), located(
            target
        )
        temp_path = f"{target_path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        with (
            source_fs.open_input_stream(source_path, compression=None) as input_stream,
            target_fs.open_output_stream(temp_path, compression=None) as output_stream,
        ):
            shutil.copyfileobj(input_stream, output_stream, 1 << 22)
        target_fs.move(temp_path, target_path)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, paths in enumerate(batch.to_pylist()):
                try:
                    copy_file(**paths)
                except (OSError, pa.ArrowException):
                    yield batch.slice(i, 1)

    return paths_df.mapInArrow(copy_partition, paths_df.schema).collect()


def renumber_lines(df: DataFrame, all_lines_df: DataFrame, n_files: int) -> DataFrame:
    """Convert ``line_no`` in ``df``, a subset of ``all_lines_df``, to 1-based numbers per file."""
    offsets_df = all_lines_df.groupBy("file_path").agg(
        expr("min(line_no) AS first_line_no")
    )
    joined_df = df.join(
        broadcast(offsets_df) if n_files <= _MAX_BROADCAST_ROWS else offsets_df,
        "file_path",
    )
    renumbered_df = joined_df.withColumn("line_no", expr("line_no - first_line_no + 1"))
    return renumbered_df.selectExpr(*df.columns)
