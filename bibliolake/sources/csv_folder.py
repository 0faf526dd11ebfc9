"""Read a folder of gzip CSV files, grouped into units that each load atomically.

Two layouts are supported, and may be mixed:

* single files, ``<table>.csv.gz`` or ``<table>_<shard>.csv.gz``, where each file is a unit;
* folders of part files as written by the export, ``<table>/`` or ``<table>/shard=<n>/``, where
  each folder is a unit.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from bibliolake.functions.csv_text import table_key_of, strip_carriage_return
from bibliolake.model.layouts import LAYOUTS
from bibliolake.operators.csv_framing import (
    ChunkSummary,
    compute_section_contexts,
    compute_framing,
    summary_of,
)
from bibliolake.operators.csv_records import lines_to_records_lenient, lines_to_records
from bibliolake.runtime.storage import FileEntry, Storage
from bibliolake.sources.byte_streams import BUFFER_BYTES
from bibliolake.sources.csv_sections import CsvSection, read_csv_sections
from bibliolake.sources.gzip_sections import Section, digest_sections
from bibliolake.sources.manifest import ExportManifest
from bibliolake.sources.text_files import read_text_files

# Maximum size of a single record that a task can buffer.
MAX_RECORD_BYTES = 512 << 20

_CORRUPT_GZIP_MESSAGE = "cannot be read to its end as gzip"


@dataclass(frozen=True)
class CsvLoadUnit:
    """Files that are loaded or rejected together. ``table`` is None if the name matches no table.

    `inspect_csv_units` populates ``fault`` (why the unit is unreadable), ``open_headers`` (files
    whose header has an unclosed quote) and ``sections`` (splits of files readable in parallel).
    """

    name: str
    table: str | None
    files: tuple[FileEntry, ...]
    fault: str | None = None
    open_headers: frozenset[FileEntry] = frozenset()
    sections: Mapping[FileEntry, Sequence[CsvSection]] = field(
        default_factory=dict, hash=False
    )

    @property
    def size(self) -> int:
        return sum(file.size for file in self.files)


def unit_from_file(file: FileEntry) -> CsvLoadUnit:
    """Build a single-file load unit, routed to a table by its file name."""
    key = table_key_of(file.name)
    return CsvLoadUnit(file.name, key if key in LAYOUTS else None, (file,))


def list_csv_units(spark: SparkSession, csv_dir: str) -> list[CsvLoadUnit]:
    """List a folder's load units, sorted by name. Only files ending in ``.gz`` are included.

    Raises ValueError if a flat export was interrupted while replacing the folder's files.
    """
    storage = Storage(spark, csv_dir)
    if not storage.exists(csv_dir):
        raise FileNotFoundError(f"no CSV folder at {csv_dir}")
    ExportManifest(spark, csv_dir).refuse_unfinished()
    entries = storage.entries(csv_dir)
    units = [unit_from_file(file) for file in _filter_gzip_files(entries)]
    for entry in entries:
        if entry.is_folder and entry.name in LAYOUTS:
            units.extend(_list_shard_units(storage, entry))
    return sorted(units, key=lambda unit: unit.name)


def _filter_gzip_files(entries: Sequence[FileEntry]) -> tuple[FileEntry, ...]:
    return tuple(
        entry for entry in entries if not entry.is_folder and entry.name.endswith(".gz")
    )


def _list_shard_units(storage: Storage, table: FileEntry) -> Iterator[CsvLoadUnit]:
    entries = storage.entries(table.path)
    if parts := _filter_gzip_files(entries):
        yield CsvLoadUnit(table.name, table.name, parts)
    for shard in entries:
        if shard.is_folder and shard.name.startswith("shard="):
            parts = _filter_gzip_files(storage.entries(shard.path))
            yield CsvLoadUnit(f"{table.name}/{shard.name}", table.name, parts)


def inspect_csv_units(
    spark: SparkSession,
    units: Sequence[CsvLoadUnit],
    buffer_bytes: int = BUFFER_BYTES,
    section_bytes: int | None = None,
) -> list[CsvLoadUnit]:
    """Return ``units`` with the metadata needed to split untrusted files into records.

    A single pass fully decompresses every routed file and tracks its quote state. It holds one
    buffer and no rows, so it scales regardless of file size or the number of corrupt files.
    An oversized file with multiple gzip members is split across tasks; see `digest_sections`.
    """
    files = [file for unit in units if unit.table for file in unit.files]
    results = digest_sections(spark, files, summary_of, buffer_bytes, section_bytes)
    return [
        _apply_inspection_results(unit, results) if unit.table else unit
        for unit in units
    ]


def _apply_inspection_results(
    unit: CsvLoadUnit, results: Mapping[FileEntry, list[Section] | None]
) -> CsvLoadUnit:
    if any(results[file] is None for file in unit.files):
        return replace(unit, fault=_CORRUPT_GZIP_MESSAGE)
    open_headers, sections = set(), {}
    for file in unit.files:
        summaries = [
            ChunkSummary.from_json(section.digest) for section in results[file]
        ]
        framing = compute_framing(summaries)
        if framing.longest_record > MAX_RECORD_BYTES:
            return replace(
                unit, fault=f"a record or open quote runs over {MAX_RECORD_BYTES} bytes"
            )
        if framing.header_is_open:
            open_headers.add(file)
        if len(summaries) > 1:
            with_contexts = zip(
                results[file],
                compute_section_contexts(summaries, framing.header_is_open),
            )
            sections[file] = [
                CsvSection(file.path, section.start, section.end, *context)
                for section, context in with_contexts
            ]
    return replace(unit, open_headers=frozenset(open_headers), sections=sections)


def read_csv_records(
    spark: SparkSession,
    units: Sequence[CsvLoadUnit],
    despite_stray_quotes: bool = False,
) -> DataFrame:
    """Read the records, including headers, of the routed ``units`` that have no fault.

    The columns are ``unit_no`` (the index in ``units``), ``part_no`` (the file's index in its
    unit), ``table_name``, ``record_no`` (1 for a file's header) and ``csv_text``.

    With ``despite_stray_quotes``, records are split by `lines_to_records_lenient`, and gzip
    corruption is the only fault that excludes a unit.
    """

    def assemble_records(lines_df: DataFrame) -> DataFrame:
        if despite_stray_quotes:
            return lines_to_records_lenient(
                lines_df, ["unit_no", "part_no"], MAX_RECORD_BYTES
            )
        return lines_to_records(lines_df, ["unit_no", "part_no"])

    labels = {
        file: (unit_no, part_no, unit.table, file in unit.open_headers)
        for unit_no, unit in enumerate(units)
        for part_no, file in enumerate(unit.files)
        if unit.table
        and (
            unit.fault != _CORRUPT_GZIP_MESSAGE
            if despite_stray_quotes
            else not unit.fault
        )
    }
    schema = "unit_no int, part_no int, table_name string, header_is_open boolean"
    # Inferring record boundaries after a stray quote requires one sequential pass over the file.
    splittable_units = [] if despite_stray_quotes else units
    split_files = {
        file: sections
        for unit in splittable_units
        for file, sections in unit.sections.items()
    }
    unsplit_labels = {
        file: file_labels
        for file, file_labels in labels.items()
        if file not in split_files
    }
    records_df = read_text_files(
        spark, unsplit_labels, schema, in_file_order=assemble_records
    )
    if section_labels := {
        section: labels[file] for file in split_files for section in split_files[file]
    }:
        records_df = records_df.unionByName(
            read_csv_sections(spark, section_labels, schema)
        )
    return records_df.selectExpr(
        "* EXCEPT (header_is_open, line_no, line)",
        "line_no AS record_no",
        f"{strip_carriage_return('line')} AS csv_text",
    )
