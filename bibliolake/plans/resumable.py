"""Write an entity's tables in checkpointed waves, so an interrupted job loses at most one wave.

The first wave of input files overwrites the tables, and later waves are appended through
`StagedCommits`. Entities that keep only the first record per id also store each wave's ids next to
their tables. Later waves, in the same run or a resumed one, deduplicate against those ids and never
reread completed files.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import SparkSession

from bibliolake.model.entities import Entity, KeepPolicy
from bibliolake.plans.intake import IngestedRecords, plan_entity_waves, take_in
from bibliolake.runtime.drafts import StagedCommits
from bibliolake.runtime.parallel import map_concurrently
from bibliolake.runtime.scratch import read_parquet, store
from bibliolake.sources.snapshot import SnapshotFile

# Maps each table's path, relative to the output directory, to a function that overwrites a given
# directory with the table's rows.
TableWriters = Mapping[str, Callable[[str], object]]


class WaveCheckpoint:
    """Track the write progress of one entity's tables under ``output_dir``."""

    def __init__(self, spark: SparkSession, entity: Entity, output_dir: str):
        self._spark = spark
        self._entity = entity
        self._folder = output_dir
        self._drafts = StagedCommits(
            spark, output_dir, f"{output_dir}/_waves/{entity.name}"
        )
        self._ids_table = f"_first_ids/{entity.name}"
        self._finished: list[list] = []
        for entry in self._drafts.journal.entries():
            self._finished = (
                [*self._finished, entry["files"]] if "files" in entry else []
            )

    def next_folder(self) -> str:
        """Return the next wave's directory, which also holds any interrupted wave's output."""
        return self._drafts.next_folder() if self._finished else self._folder

    def fill(
        self,
        files: Sequence[SnapshotFile],
        build_writers: Callable[[IngestedRecords], TableWriters],
        *,
        quarantine: bool,
        resume: bool,
        wave_bytes: int | None,
        stop_after: int | None = None,
    ) -> None:
        """Write ``files`` to the tables, skipping completed files if ``resume`` is set.

        If ``stop_after`` is given, at most that many files are processed.
        """
        if self._finished and not resume:
            self._drafts.journal.append({"starts_over": True})
            self._finished = []
        completed_files = [file for wave in self._finished for file in wave]
        if completed_files != _describe_files(files[: len(completed_files)]):
            raise ValueError(
                f"cannot resume: finished files of {self._entity.name} have changed"
            )
        self._drafts.recover()
        pending_files = files[len(completed_files) :][:stop_after]
        waves = plan_entity_waves(self._spark, self._entity, pending_files, wave_bytes)
        for wave in waves if waves or self._finished else [[]]:
            self._write(wave, build_writers, quarantine)

    def _write(
        self,
        files: Sequence[SnapshotFile],
        build_writers: Callable[[IngestedRecords], TableWriters],
        quarantine: bool,
    ) -> None:
        track_ids = self._entity.keep is KeepPolicy.FIRST
        seen_ids_df = None
        target_dir = self.next_folder()
        if track_ids and self._finished:
            seen_ids_df = read_parquet(
                self._spark, "id string", f"{self._folder}/{self._ids_table}"
            )
        with take_in(
            self._spark, self._entity, files, quarantine, seen_ids_df
        ) as ingested:
            writers = dict(build_writers(ingested))
            if track_ids:
                writers[self._ids_table] = partial(store, ingested.records.select("id"))
            map_concurrently(
                self._spark,
                lambda table: writers[table](f"{target_dir}/{table}"),
                writers,
            )
        self._drafts.commit(
            {"files": _describe_files(files)}, list(writers) if self._finished else []
        )
        self._finished.append(_describe_files(files))


def _describe_files(files: Sequence[SnapshotFile]) -> list[list]:
    return [[file.file_path, file.size] for file in files]
