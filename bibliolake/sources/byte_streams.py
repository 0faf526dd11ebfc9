"""Stream files of any size through a function in Spark tasks, one buffer at a time."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bibliolake.runtime.frames import union_all
from bibliolake.runtime.storage import FileEntry
from bibliolake.runtime.task_files import (
    distribute_files_by_size,
    located,
    register_pickle_by_value,
)
from bibliolake.sources.text_files import build_labelled_scans, get_oversize_threshold

BUFFER_BYTES = 1 << 20

DigestFn = Callable[[Iterator[bytes]], Any]
RangeScanFn = Callable[[pa.NativeFile, int, int], Any]

_RESULT_SCHEMA = "number int, result string"

# Makes Spark's text reader return the raw bytes of a gzip file without decompressing them. Spark
# ships Hadoop's shaded client, where the codec's config key is relocated along with the classes.
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
}


class CorruptGzipError(ValueError):
    """Raised when the input is not a sequence of complete gzip members with valid checksums."""


class ByteRange(NamedTuple):
    """A file's bytes from ``start`` (inclusive) to ``end`` (exclusive)."""

    file: FileEntry
    start: int
    end: int


def buffers(
    file: pa.NativeFile, start: int, end: int, buffer_bytes: int = BUFFER_BYTES
) -> Iterator[bytes]:
    """Lazily read a byte range of an open file, one buffer at a time."""
    return (
        file.read_at(min(buffer_bytes, end - pos), pos)
        for pos in range(start, end, buffer_bytes)
    )


def decompress_gzip(
    compressed: Iterable[bytes], buffer_bytes: int = BUFFER_BYTES
) -> Iterator[bytes]:
    """Decompress a gzip stream in chunks of at most ``buffer_bytes``, at any compression ratio."""
    return map(itemgetter(0), decompress_gzip_with_offsets(compressed, buffer_bytes))


def decompress_gzip_with_offsets(
    compressed: Iterable[bytes], buffer_bytes: int
) -> Iterator[tuple[bytes, int]]:
    """Yield each decompressed chunk with the compressed end offset of the last complete member."""
    decompressor = None
    bytes_read = 0
    last_member_end = 0
    for data in compressed:
        bytes_read += len(data)
        while data:
            decompressor = decompressor or zlib.decompressobj(16 + zlib.MAX_WBITS)
            try:
                chunk = decompressor.decompress(data, buffer_bytes)
            except zlib.error as error:
                raise CorruptGzipError(str(error)) from error
            data = decompressor.unconsumed_tail
            if decompressor.eof:
                data = decompressor.unused_data
                decompressor = None
                last_member_end = bytes_read - len(data)
            yield chunk, last_member_end
    if decompressor:
        raise CorruptGzipError("the stream is cut off")


def split_into_byte_ranges(
    spark: SparkSession, files: Sequence[FileEntry], range_bytes: int | None = None
) -> dict[FileEntry, list[ByteRange]]:
    """Split files every ``range_bytes``; by default, split oversized ones into task-sized ranges."""
    threshold = get_oversize_threshold(spark, files)

    def split_file(file: FileEntry) -> list[ByteRange]:
        step = range_bytes or (threshold // 2 if file.size > threshold else threshold)
        return [
            ByteRange(file, pos, min(pos + step, file.size))
            for pos in range(0, file.size, step)
        ]

    return {file: split_file(file) for file in files}


def scan_byte_ranges(
    spark: SparkSession, byte_ranges: Sequence[ByteRange], examine: RangeScanFn
) -> dict[ByteRange, Any]:
    """Call ``examine(open_file, start, end)`` on each byte range and collect the results.

    Results must be small and JSON-serializable. Tasks receive paths and open the files directly.
    Ranges that cannot be opened or read are omitted; see `digest_with_spark_reader` for a fallback.
    """
    if not byte_ranges:
        return {}
    rows = [
        (index, file.path, start, end)
        for index, (file, start, end) in enumerate(byte_ranges)
    ]
    sizes = [end - start for _, start, end in byte_ranges]
    ranges_df = distribute_files_by_size(
        spark, rows, "number int, path string, start bigint, end bigint", sizes
    )
    results = ranges_df.mapInArrow(
        partial(_scan_range_batches, examine), _RESULT_SCHEMA
    ).collect()
    return {byte_ranges[index]: json.loads(result) for index, result in results}


def digest_with_spark_reader(
    spark: SparkSession, files: Sequence[FileEntry], digest: DigestFn
) -> dict[FileEntry, Any]:
    """Apply ``digest`` to the raw bytes of each gzip file, reading each file in a single task.

    This uses Spark's own reader, which supports every storage backend and raises on real storage
    failures. The bytes arrive in chunks split at each line feed byte.
    """

    def digest_lines(lines_df: DataFrame) -> DataFrame:
        binary_df = lines_df.selectExpr("file", "size", "binary(line) AS line")
        return binary_df.mapInArrow(
            partial(_digest_line_batches, digest), _RESULT_SCHEMA
        )

    labels = {file: (index, file.size) for index, file in enumerate(files) if file.size}
    scans = build_labelled_scans(
        spark, labels, "file int, size bigint", _PASSTHROUGH_CODEC_OPTIONS
    )
    results = dict(union_all(map(digest_lines, scans)).collect()) if labels else {}
    empty_digest = json.dumps(digest(iter([])))
    return {
        file: json.loads(results.get(index, empty_digest))
        for index, file in enumerate(files)
    }


def _to_result_batch(index: int, result: Any) -> pa.RecordBatch:
    indices = pa.array([index], pa.int32())
    return pa.record_batch({"number": indices, "result": [json.dumps(result)]})


def _scan_range_batches(
    examine: RangeScanFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, path, start, end in zip(*batch.to_pydict().values()):
            try:
                filesystem, path = located(path)
                with filesystem.open_input_file(path) as file:
                    result = examine(file, start, end)
            except (OSError, pa.ArrowException):
                continue
            yield _to_result_batch(index, result)


def _digest_line_batches(
    digest: DigestFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def restore_newlines(
        rows: Iterator[tuple], bytes_remaining: int
    ) -> Iterator[bytes]:
        for *_, line in rows:
            yield (line + b"\n")[:bytes_remaining]
            bytes_remaining -= len(line) + 1

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (file_index, size), file_rows in groupby(rows, itemgetter(0, 1)):
        yield _to_result_batch(file_index, digest(restore_newlines(file_rows, size)))


register_pickle_by_value(__name__)
