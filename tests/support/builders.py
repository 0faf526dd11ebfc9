"""Helpers for writing small snapshots, CSV directories and archives without Spark."""

from __future__ import annotations

import csv
import gzip
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ENTITY_NAMES = ("works", "authors", "concepts", "institutions", "publishers", "sources")

Line = dict | str
LinesByFile = Mapping[str, Sequence[Line]]

_ARROW_TYPES = {
    "line_no": pa.int64(),
    "record_no": pa.int64(),
    "request_id": pa.int64(),
}


def data_file_path(entity: str, day: str = "2023-01-01", name: str = "part") -> str:
    return f"data/{entity}/updated_date={day}/{name}.gz"


def serialize_line(line: Line) -> str:
    return line if isinstance(line, str) else json.dumps(line)


def write_files(output_dir: Path, files: LinesByFile, line_end: str = "\n") -> str:
    """Write lines to gzip files under ``output_dir``, serializing dict records as JSON."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        text = "".join(serialize_line(line) + line_end for line in lines)
        (output_dir / name).write_bytes(gzip.compress(text.encode()))
    return str(output_dir)


def read_csv_parts(csv_dir: Path) -> list[list[list[str]]]:
    """Return the records of each gzip CSV file under ``csv_dir``, including headers."""
    parts = []
    for path in sorted(csv_dir.rglob("*.csv.gz")):
        with gzip.open(path, "rt", encoding="utf-8", newline="") as stream:
            parts.append(list(csv.reader(stream)))
    return parts


def read_csv_rows(csv_dir: Path) -> list[list[str]]:
    return sorted(row for part in read_csv_parts(csv_dir) for row in part[1:])


def _write_table(path: Path, columns: str, rows: Iterable[tuple]) -> None:
    types = {**_ARROW_TYPES, "folder_date": pa.date32(), "merge_date": pa.date32()}
    schema = pa.schema(
        [(name, types.get(name, pa.string())) for name in columns.split()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_lines(path: Path, files: LinesByFile) -> None:
    """Write snapshot lines to one Parquet file, reversed to expose any reliance on row order."""
    rows = [
        (
            name,
            line_no,
            date.fromisoformat(name.split("=")[1][:10]),
            serialize_line(line),
        )
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    _write_table(path, "file_path line_no folder_date line", reversed(rows))


def write_archive(
    archive_dir: Path,
    files: LinesByFile,
    csv_files: LinesByFile | None = None,
    requests: Iterable[tuple] = (),
    migrated: LinesByFile | None = None,
) -> str:
    """Write all archive tables from snapshot files, CSV files and lookup requests."""
    for entity in ENTITY_NAMES:
        entity_files = {
            name: lines for name, lines in files.items() if name.split("/")[1] == entity
        }
        write_lines(archive_dir / f"{entity[:-1]}_lines.parquet", entity_files)
    for table, export in (
        ("csv_records", csv_files),
        ("migrated_records", migrated or csv_files),
    ):
        records = [
            (name, 3 * record_no + 2, text)
            for name, texts in (export or {}).items()
            for record_no, text in enumerate(texts)
        ]
        _write_table(
            archive_dir / f"{table}.parquet",
            "file_name record_no csv_text",
            reversed(records),
        )
    _write_table(
        archive_dir / "merged_ids.parquet", "entity id merged_into_id merge_date", []
    )
    _write_table(archive_dir / "lookup_keys.parquet", "request_id entity_id", requests)
    non_data_lines = [
        ("data/works/manifest", 1, "{}"),
        ("data/works/shallow.gz", 1, '{"id": "W0"}'),
    ]
    _write_table(
        archive_dir / "stray_lines.parquet", "file_path line_no line", non_data_lines
    )
    return str(archive_dir)


def write_entity_archive(archive_dir: Path, **lines_by_entity: Sequence[Line]) -> str:
    """Write an archive with one snapshot file for each given entity."""
    return write_archive(
        archive_dir,
        {data_file_path(entity): lines for entity, lines in lines_by_entity.items()},
    )


def authorship(
    author_id: str | None, *institution_ids: str, name: str | None = None
) -> dict:
    return {
        "author": {"id": author_id, "display_name": name},
        "institutions": [{"id": institution_id} for institution_id in institution_ids],
    }
