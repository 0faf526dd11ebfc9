"""Reassemble multiline CSV records from individual lines."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bibliolake.runtime.task_files import register_pickle_by_value

_FIELD_PATTERN = r'(?:"[^"]*(?:""[^"]*)*"|[^",\n]*)'
_VALID_RECORD_RE = re.compile(rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*\r?".encode())

_RECORDS_PER_BATCH = 4096

_BatchIterator = Iterator[pa.RecordBatch]


def lines_to_records(lines_df: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    """Merge lines so that ``line`` is a full record and ``line_no`` its 1-based number in its file.

    A record ends at the first line that leaves no quote open, or at the end of the file. Quote state
    depends on all preceding lines, so each file's lines must be contiguous and in order, as they are
    when scanning gzip files. Lines are streamed in Arrow batches without a shuffle, and only the
    incomplete record at the end of a batch is buffered. The integer ``file_columns`` identify the
    file, and ``header_is_open`` is the per-file flag computed by `csv_framing`.
    """
    return _map_per_file(lines_df, file_columns, _assemble_records)


def lines_to_records_lenient(
    lines_df: DataFrame, file_columns: Sequence[str], max_record_bytes: int
) -> DataFrame:
    """Like `lines_to_records`, but a stray quote does not corrupt the records that follow it.

    A line with an unbalanced quote is merged with the lines up to the next such line only if the
    result fits in ``max_record_bytes`` and its quotes enclose whole fields. Otherwise each line
    becomes its own record, and the last may start a new one. This processes every line in Python.
    """
    return _map_per_file(
        lines_df, file_columns, partial(_assemble_records_lenient, max_record_bytes)
    )


def split_records_lenient(
    lines: Iterable[bytes], max_record_bytes: int
) -> Iterator[bytes]:
    """Group one file's lines into records, following the rules of `lines_to_records_lenient`."""
    buffer, n_bytes = [], 0
    for line in lines:
        has_odd_quotes = line.count(b'"') % 2
        n_bytes = n_bytes + 1 + len(line)
        can_extend = buffer and n_bytes <= max_record_bytes
        if can_extend and not has_odd_quotes:
            buffer.append(line)
        elif can_extend and _VALID_RECORD_RE.fullmatch(
            record := b"\n".join([*buffer, line])
        ):
            yield record
            buffer = []
        else:
            yield from buffer if has_odd_quotes else [*buffer, line]
            buffer = [line] * has_odd_quotes
            n_bytes = len(line)
    yield from buffer


def _assemble_records_lenient(
    max_record_bytes: int, batches: _BatchIterator
) -> _BatchIterator:
    first_batch = next(batches)
    raw_lines = (
        batch["line"].cast(pa.large_binary()).to_pylist()
        for batch in chain([first_batch], batches)
    )
    records = split_records_lenient(chain.from_iterable(raw_lines), max_record_bytes)
    n_records = 0
    while chunk := list(islice(records, _RECORDS_PER_BATCH)):
        # Unlike a cast, a view preserves invalid UTF-8 so that it can be validated downstream.
        record_texts = (
            pa.array(chunk, pa.large_binary())
            .view(pa.large_string())
            .cast(first_batch["line"].type)
        )
        yield _build_record_batch(first_batch, record_texts, n_records)
        n_records += len(chunk)


def _map_per_file(
    lines_df: DataFrame,
    file_columns: Sequence[str],
    assemble_fn: Callable[[_BatchIterator], _BatchIterator],
) -> DataFrame:
    def process_partition(batches: _BatchIterator) -> _BatchIterator:
        for _, file_batches in groupby(
            _split_batches_by_file(batches, file_columns), itemgetter(0)
        ):
            yield from assemble_fn(batch for _, batch in file_batches)

    return lines_df.mapInArrow(process_partition, lines_df.schema)


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch], file_columns: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in file_columns])
        file_boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *file_boundaries, len(batch)]):
            yield tuple(keys[start]), batch[start:end]


def _assemble_records(batches: _BatchIterator) -> _BatchIterator:
    buffer, n_quotes, n_records = [], 0, 0
    for batch in batches:
        cumulative_quotes = n_quotes + np.cumsum(
            pc.count_substring(batch["line"], '"').to_numpy()
        )
        n_quotes = cumulative_quotes[-1]
        ends = (
            np.flatnonzero(cumulative_quotes % 2 == batch["header_is_open"][0].as_py())
            + 1
        )
        if len(ends):
            yield _concat_lines(
                [*buffer, batch[: ends[-1]]], sum(map(len, buffer)) + ends, n_records
            )
            buffer = []
            batch = batch[ends[-1] :]
            n_records = n_records + len(ends)
        if len(batch):
            buffer.append(batch)
    if buffer:
        yield _concat_lines(buffer, np.array([sum(map(len, buffer))]), n_records)


def _concat_lines(
    line_batches: list[pa.RecordBatch], ends: np.ndarray, record_offset: int
) -> pa.RecordBatch:
    lines = (
        pa.concat_batches(line_batches) if len(line_batches) > 1 else line_batches[0]
    )
    offsets = np.append(0, ends).astype(np.int32)
    line_texts = lines["line"]
    record_texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, line_texts), pa.scalar("\n", line_texts.type)
    )
    return _build_record_batch(lines, record_texts, record_offset)


def _build_record_batch(
    lines: pa.RecordBatch, record_texts: pa.Array, record_offset: int
) -> pa.RecordBatch:
    """Build a batch of numbered ``record_texts``, copying the file-level columns from ``lines``."""
    record_columns = {
        "line_no": np.arange(1, len(record_texts) + 1) + record_offset,
        "line": record_texts,
    }
    metadata_columns = (
        name for name in lines.schema.names if name not in record_columns
    )
    columns = record_columns | {
        name: pa.repeat(lines[name][0], len(record_texts)) for name in metadata_columns
    }
    return pa.record_batch(columns, schema=lines.schema)


register_pickle_by_value(__name__)
