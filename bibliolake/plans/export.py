"""Flatten a snapshot into gzip CSV.

The CSV directory has this layout::

    <works table>/shard=<n>/part-*.csv.gz    rows from the n-th works file
    <other table>/part-*.csv.gz
    _quarantine/<entity>/                    malformed lines, as Parquet
    _unknown_fields/<entity>/                keys not mapped to any column, as Parquet
    _first_ids/<entity>/                     ids whose first record has been written
    _journal/, _waves/                       checkpoints of completed input files

`export_flat_csv` instead writes named files to a single directory, for loaders that expect that.

Values are written as they appear in the snapshot. Type validation is left to the load step.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from bibliolake.model.entities import (
    ENTITIES,
    OTHER_ENTITIES,
    CANONICAL_ID_KEY,
    WORKS,
    Entity,
    KeepPolicy,
)
from bibliolake.model.layouts import TableLayout
from bibliolake.operators.unnest import flatten_to_text_rows
from bibliolake.plans.intake import IngestedRecords, plan_entity_waves, take_in
from bibliolake.plans.resumable import WaveCheckpoint, TableWriters
from bibliolake.quality.inventory import csv_unit_inventory
from bibliolake.quality.records import raise_on_unknown_fields, find_unknown_fields
from bibliolake.runtime.frames import create_literal_df
from bibliolake.runtime.journal import Journal
from bibliolake.runtime.parallel import map_concurrently, run_concurrently
from bibliolake.runtime.scratch import StagedIterations, store, create_temp_dir
from bibliolake.runtime.waves import split_into_waves
from bibliolake.sinks.csv_tables import (
    create_shard_writer,
    write_csv,
    write_csv_shards,
    write_empty_shards,
)
from bibliolake.sinks.flat_csv import FlatCsvWriter
from bibliolake.sources.csv_folder import list_csv_units
from bibliolake.sources.snapshot import SnapshotFile, list_snapshot_files


@dataclass(frozen=True)
class CompletedShard:
    """A works file fully exported to all twelve tables, and the 1-based run that completed it."""

    file_path: str
    shard: int
    size: int
    run: int


def export_works(
    spark: SparkSession,
    snapshot_dir: str,
    csv_dir: str,
    *,
    quarantine: bool = False,
    resume: bool = False,
    stop_after: int | None = None,
    wave_bytes: int | None = None,
    id_key: str = CANONICAL_ID_KEY,
) -> list[CompletedShard]:
    """Flatten the works of a snapshot into twelve tables with one shard per input file.

    Files are processed in waves of ``wave_bytes``, and each completed wave is checkpointed. By
    default all existing output is overwritten. With ``resume``, completed shards are skipped and
    incomplete ones are overwritten; files appended to the end of the snapshot are also picked up.
    ``stop_after`` ends the run after that many files, so it can be resumed later.

    ``id_key`` is the key inside ``ids`` that holds the catalogue's canonical id. A malformed line
    fails the job unless ``quarantine`` is set. Returns all completed shards.
    """
    files = list_snapshot_files(spark, snapshot_dir, WORKS)
    journal = _journal(spark, csv_dir)
    last_entry = journal.latest() if resume else None
    run = last_entry["run"] + 1 if last_entry else 1
    if not resume:
        journal.append({"run": run, "starts_over": True, "shards": []})
    completed = list_completed_shards(spark, csv_dir)
    _check_snapshot_unchanged(completed, files)

    pending = files[len(completed) :][:stop_after]
    for wave in split_into_waves(spark, pending, wave_bytes) if files else [[]]:
        _export_wave(
            spark, wave, csv_dir, quarantine, id_key, keep_other_shards=bool(completed)
        )
        shards = [(file.file_path, file.shard, file.size) for file in wave]
        journal.append({"run": run, "starts_over": False, "shards": shards})
        completed.extend(CompletedShard(*shard, run) for shard in shards)
    return completed


def list_completed_shards(spark: SparkSession, csv_dir: str) -> list[CompletedShard]:
    """Return the works shards that the CSV directory's journal records as complete."""
    completed = []
    for entry in _journal(spark, csv_dir).entries():
        if entry["starts_over"]:
            completed.clear()
        completed.extend(
            CompletedShard(*shard, entry["run"]) for shard in entry["shards"]
        )
    return completed


def shard_inventory(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Compute control totals per works table and completed shard from the exported CSV."""
    shards = create_literal_df(
        spark,
        [
            (shard.shard, shard.file_path, shard.run)
            for shard in list_completed_shards(spark, csv_dir)
        ],
        "shard int, file_path string, run int",
    )
    units = [unit for unit in list_csv_units(spark, csv_dir) if "/shard=" in unit.name]
    shard_expr = "int(substring_index(unit, '=', -1)) AS shard"
    return (
        csv_unit_inventory(spark, units)
        .selectExpr("*", shard_expr)
        .join(shards, "shard")
    )


def export_entities(
    spark: SparkSession,
    snapshot_dir: str,
    csv_dir: str,
    file_cap: int = 0,
    *,
    quarantine: bool = False,
    strict_fields: bool = False,
    entities: Sequence[Entity] = OTHER_ENTITIES,
    resume: bool = False,
    stop_after: int | None = None,
    wave_bytes: int | None = None,
    id_key: str = CANONICAL_ID_KEY,
) -> None:
    """Flatten authors, concepts, institutions, publishers and sources into nineteen tables.

    A positive ``file_cap`` limits the number of files per entity, for trial runs. A malformed line
    fails the job unless ``quarantine`` is set. Keys not mapped to any column are reported per wave,
    and fail the job if ``strict_fields`` is set. Existing output is overwritten; ``resume``,
    ``stop_after``, ``wave_bytes`` and ``id_key`` work as in `export_works`, but per entity.
    Deduplication keeps the first record for each id, even across waves and restarts.
    """

    def create_writers(entity: Entity, ingested: IngestedRecords) -> TableWriters:
        unknown_fields = find_unknown_fields(ingested.records, entity)
        if strict_fields:
            raise_on_unknown_fields(unknown_fields)
        return {
            **{
                t.name: partial(write_csv, flatten_to_text_rows(ingested.records, t))
                for t in entity.layouts
            },
            f"_quarantine/{entity.name}": partial(store, ingested.malformed),
            f"_unknown_fields/{entity.name}": partial(store, unknown_fields),
        }

    def export_entity(entity: Entity) -> None:
        WaveCheckpoint(spark, entity.with_id_key(id_key), csv_dir).fill(
            list_snapshot_files(spark, snapshot_dir, entity, file_cap),
            partial(create_writers, entity),
            quarantine=quarantine,
            resume=resume,
            wave_bytes=wave_bytes,
            stop_after=stop_after,
        )

    map_concurrently(spark, export_entity, entities)


def export_flat_csv(
    spark: SparkSession,
    snapshot_dir: str,
    csv_dir: str,
    id_key: str = CANONICAL_ID_KEY,
    *,
    quarantine: bool = False,
    wave_bytes: int | None = None,
) -> None:
    """Flatten an entire snapshot into files with one header each, directly in ``csv_dir``.

    The n-th works file produces ``<table>_<n>.csv.gz`` for each works table, and every other table
    is a single ``<table>.csv.gz``. ``id_key`` is the key inside ``ids`` that holds the catalogue's
    canonical id. A malformed line fails the job unless ``quarantine`` is set.

    Files from a previous export are overwritten, and the new files are recorded in the manifest.
    If the directory contains gzip files that would not be overwritten, e.g. from an export with
    more works files, the job fails with a list of them before writing anything.
    """

    def export_entity(entity: Entity) -> None:
        files = list_snapshot_files(spark, snapshot_dir, entity)
        shard_expr = "shard" if entity is WORKS else "0 AS shard"
        waves = plan_entity_waves(spark, entity, files, wave_bytes) or [[]]
        staged_ids = StagedIterations(spark)
        seen_ids = None
        for wave_index, wave in enumerate(waves):
            with take_in(
                spark, entity.with_id_key(id_key), wave, quarantine, seen_ids
            ) as ingested:
                if entity.keep is KeepPolicy.FIRST and wave is not waves[-1]:
                    staged_ids.add(ingested.records.select("id"), "count(*)")
                    seen_ids = staged_ids.all_steps()
                tables = (
                    (t, flatten_to_text_rows(ingested.records, t, shard_expr))
                    for t in entity.layouts
                )
                quarantine_writer = ingested.malformed.write.mode(
                    "append" if wave_index else "overwrite"
                )
                run_concurrently(
                    spark,
                    *(partial(csv_writer.add, *table) for table in tables),
                    partial(
                        quarantine_writer.parquet,
                        f"{csv_dir}/_quarantine/{entity.name}",
                    ),
                )

    n_works_files = len(list_snapshot_files(spark, snapshot_dir, WORKS))
    with create_temp_dir(spark, "csv-parts") as parts_dir:
        csv_writer = FlatCsvWriter(spark, csv_dir, parts_dir, n_works_files)
        map_concurrently(spark, export_entity, ENTITIES.values())
        csv_writer.finish()


def _journal(spark: SparkSession, csv_dir: str) -> Journal:
    return Journal(spark, f"{csv_dir}/_journal")


def _check_snapshot_unchanged(
    completed: Sequence[CompletedShard], files: Sequence[SnapshotFile]
) -> None:
    current_files = {(file.file_path, file.shard, file.size) for file in files}
    for shard in completed:
        if (shard.file_path, shard.shard, shard.size) not in current_files:
            raise ValueError(
                f"cannot resume: {shard.file_path} has changed or is no longer shard {shard.shard}"
            )


def _export_wave(
    spark: SparkSession,
    files: Sequence[SnapshotFile],
    csv_dir: str,
    quarantine: bool,
    id_key: str,
    keep_other_shards: bool,
) -> None:
    with take_in(spark, WORKS.with_id_key(id_key), files, quarantine) as ingested:

        def write_table(layout: TableLayout) -> None:
            table_dir = f"{csv_dir}/{layout.name}"
            observation = Observation()
            df = flatten_to_text_rows(ingested.records, layout, "shard")
            df = df.observe(observation, expr("to_json(collect_set(shard)) AS shards"))
            write_csv_shards(df, table_dir, keep_other_shards)
            empty_shards = {file.shard for file in files}.difference(
                json.loads(observation.get["shards"])
            )
            write_empty_shards(spark, layout, table_dir, empty_shards)

        def write_quarantine() -> None:
            writer = create_shard_writer(ingested.malformed, keep_other_shards)
            writer.parquet(f"{csv_dir}/_quarantine/{WORKS.name}")

        run_concurrently(
            spark,
            *(partial(write_table, layout) for layout in WORKS.layouts),
            write_quarantine,
        )
