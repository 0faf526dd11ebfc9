"""Shared ingestion step for jobs that read snapshot files: parse once, reuse for many tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bibliolake.model.entities import Entity, KeepPolicy
from bibliolake.operators.first_places import get_first_unseen_records
from bibliolake.operators.records import (
    filter_malformed_lines,
    parse_lines,
    filter_valid_records,
    raise_on_malformed,
)
from bibliolake.operators.versions import kept_records
from bibliolake.runtime.scratch import computed_once
from bibliolake.runtime.waves import split_into_waves
from bibliolake.sources.snapshot import SnapshotFile, renumber_lines, read_snapshot

# A wave of this size has few enough lines for the bitmap of its first records to be broadcast.
_DEDUPLICATED_WAVE_BYTES = 16 << 30


@dataclass(frozen=True)
class IngestedRecords:
    """The records to write to an entity's tables, and its malformed lines."""

    records: DataFrame
    malformed: DataFrame


def plan_entity_waves(
    spark: SparkSession,
    entity: Entity,
    files: Sequence[SnapshotFile],
    wave_bytes: int | None,
) -> list[list[SnapshotFile]]:
    """Split ``files`` into waves, each to be ingested by one `take_in` call."""
    default_wave_bytes = (
        _DEDUPLICATED_WAVE_BYTES if entity.keep is KeepPolicy.FIRST else None
    )
    return split_into_waves(spark, files, wave_bytes or default_wave_bytes)


@contextmanager
def take_in(
    spark: SparkSession,
    entity: Entity,
    files: Sequence[SnapshotFile],
    quarantine: bool,
    seen_ids: DataFrame | None = None,
) -> Iterator[IngestedRecords]:
    """Read and parse ``files`` once, reusing the result for all actions in a ``with`` block.

    Unless ``quarantine`` is set, a malformed line raises `MalformedLineError` before the block is
    entered, and so before any of the entity's existing output is overwritten. Entities that keep
    only the first record per id also drop records in ``seen_ids``, the ids from earlier files.
    """
    input_bytes = sum(file.size for file in files)
    with ExitStack() as stack:
        lines = parse_lines(read_snapshot(spark, files), entity)
        parsed = stack.enter_context(computed_once(lines, input_bytes))
        malformed = renumber_lines(
            filter_malformed_lines(parsed, "shard"), parsed, len(files)
        )
        if not quarantine:
            raise_on_malformed(malformed)
        if entity.keep is KeepPolicy.FIRST:
            first_records = get_first_unseen_records(
                filter_valid_records(parsed), seen_ids
            )
            records = stack.enter_context(computed_once(first_records, input_bytes))
        else:
            records = kept_records(filter_valid_records(parsed), entity)
        yield IngestedRecords(records, malformed)
