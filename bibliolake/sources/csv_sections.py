"""Read the records of a single gzip CSV file in parallel tasks, without a shuffle.

Sections are split at gzip member boundaries, which can fall anywhere in a record, even inside a
quoted field. Each task skips the record its section starts in and reads past the end of the section
to complete its last record.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from bibliolake.operators.csv_framing import find_newlines_by_quote_parity
from bibliolake.runtime.task_files import (
    distribute_files_by_size,
    located,
    register_pickle_by_value,
)
from bibliolake.sources.byte_streams import buffers, decompress_gzip

_SECTION_SCHEMA = """struct<path string, start bigint, end bigint,
                     in_quotes boolean, first_record bigint, last_record bigint>"""


class CsvSection(NamedTuple):
    """A byte range of complete gzip members, with its `csv_framing.SectionContext`."""

    path: str
    start: int
    end: int
    in_quotes: bool
    first_record: int
    last_record: int


def read_csv_sections(
    spark: SparkSession, labels: Mapping[CsvSection, tuple], label_schema: str
) -> DataFrame:
    """Read each record as a ``line``, with its section's labels and its record number in the file."""
    rows = [
        (section._asdict(), *section_labels)
        for section, section_labels in labels.items()
    ]
    sizes = [section.end - section.start for section in labels]
    sections_df = distribute_files_by_size(
        spark, rows, f"section {_SECTION_SCHEMA}, {label_schema}", sizes
    )
    return sections_df.mapInArrow(
        _read_section_batches, f"{label_schema}, line_no bigint, line string"
    )


def read_section_records(
    file: pa.NativeFile, section: CsvSection
) -> Iterator[tuple[int, pa.Array]]:
    """Yield the records assigned to a section as ``(first record number, array)`` pairs."""
    record_no = section.first_record
    n_skipped = int(section.start > 0)
    for records in _split_records(
        decompress_gzip(buffers(file, section.start, file.size())), section.in_quotes
    ):
        yield record_no + n_skipped, records[
            n_skipped : section.last_record - record_no + 1
        ]
        record_no, n_skipped = record_no + len(records), 0
        if record_no > section.last_record:
            return


def _split_records(chunks: Iterable[bytes], in_quotes: bool) -> Iterator[pa.Array]:
    """Split ``chunks`` into binary records, buffering only the partial record between chunks."""
    pending = []
    for chunk in chunks:
        newlines, parity = find_newlines_by_quote_parity(chunk)
        record_ends = newlines[in_quotes] + 1
        in_quotes = in_quotes != parity
        if len(record_ends):
            data = b"".join([*pending, chunk])
            offsets = np.append(0, len(data) - len(chunk) + record_ends).astype(
                np.int32
            )
            arrow_buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
            yield pc.binary_slice(
                pa.Array.from_buffers(pa.binary(), len(record_ends), arrow_buffers),
                0,
                -1,
            )
            pending, chunk = [], chunk[record_ends[-1] :]
        pending.append(chunk)
    if remainder := b"".join(pending):
        yield pa.array([remainder.removesuffix(b"\n")], pa.binary())


def _read_section_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        section = CsvSection(**row["section"][0].as_py())
        filesystem, path = located(section.path)
        with filesystem.open_input_file(path) as file:
            for record_no, records in read_section_records(file, section):
                columns = [
                    pa.repeat(label[0], len(records)) for label in row.columns[1:]
                ]
                # Unlike a cast, a view passes invalid UTF-8 through for downstream validation.
                columns += [
                    pa.array(np.arange(len(records)) + record_no),
                    records.view(pa.string()),
                ]
                yield pa.record_batch(
                    columns, [*row.schema.names[1:], "line_no", "line"]
                )


register_pickle_by_value(__name__)
