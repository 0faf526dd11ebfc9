"""Token ids as length-delimited binary records, with an offset index for random access.

A dataset directory contains ``records/part-<n>.bin``, sorted by document id, and the Parquet table
``index``. All numbers are little-endian. The record layout is::

    uint64 length | uint32 masked CRC-32 of length | payload | uint32 masked CRC-32 of payload

and the payload layout is::

    int64 document id | uint8 has-id flag | uint8 bytes per token (2 or 4) | token ids

Checksums are masked (rotated and offset), because a plain CRC is weak over data with embedded CRCs.
Each task writes to a temporary file and renames it on completion, so a retry leaves no partial part
file. The index is written last; a directory without one is incomplete.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id, xxhash64

from bibliolake.llm.arrays import (
    SLICE_SIZE,
    to_list_array,
    slice_by_size,
    flatten_lists,
    lengths_to_offsets,
)
from bibliolake.llm.columns import column, deterministic_uniform, clean_text_col
from bibliolake.llm.vocabularies import FileTokenizer
from bibliolake.llm.workers import ship_library
from bibliolake.runtime.frames import shuffle_partitions
from bibliolake.runtime.scratch import read_parquet, stage_measured
from bibliolake.runtime.storage import Storage

INDEX_SCHEMA = "doc_id bigint, part int, offset bigint, length bigint, start bigint, n_tokens bigint"

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEAD = struct.Struct("<q?B")
_MASK_DELTA = 0xA282EAD8

# Per-file token offsets (12 bytes each) are broadcast up to this many files, and shuffled above it.
_MAX_BROADCAST_FILES = 1 << 20


class CorruptRecord(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def frame(payload: bytes) -> bytes:
    """Encode ``payload`` as a length-prefixed, checksummed record."""
    length = _LENGTH.pack(len(payload))
    return b"".join(
        (length, _masked_checksum(length), payload, _masked_checksum(payload))
    )


def decode_record(record: bytes) -> bytes:
    """Validate exactly one complete record and return its payload."""
    start = _LENGTH.size + _CHECKSUM.size
    length = record[: _LENGTH.size]
    payload = record[start : -_CHECKSUM.size]
    if record[_LENGTH.size : start] != _masked_checksum(length):
        raise CorruptRecord("the length of a record fails its checksum")
    if length != _LENGTH.pack(len(payload)) or not record.endswith(
        _masked_checksum(payload)
    ):
        raise CorruptRecord("the payload of a record is cut off or fails its checksum")
    return payload


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def write_token_records(
    docs: DataFrame,
    tokenizer: FileTokenizer,
    folder: str,
    end_id: int | None = None,
    n_files: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write one record per row, appending ``end_id`` to its tokens, and return the index.

    Rows are range-partitioned by integer id in a single shuffle into ``n_files`` partitions, which
    defaults to the session's shuffle partition count. A null or empty text produces only the end
    id, and long texts are never split. Null ids sort first; rows with duplicate ids are all
    written, ordered by text hash. Other columns are ignored, and empty input produces an empty
    index. Raises `FileExistsError` if ``folder`` already has an index.
    """
    spark = docs.sparkSession
    storage = Storage(spark, folder)
    folder = storage.qualified(folder)
    if storage.exists(f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds token records")
    storage.make_folder(f"{folder}/records")
    ship_library(spark)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    # Include the source partition id so that even identical rows can be spread across files.
    sort_cols = ["doc_id", "text_hash", "origin"]
    sorted_df = (
        docs.select(
            column(id_col).cast("long").alias("doc_id"),
            clean_text_col(text_col).alias("text"),
        )
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(n_files or shuffle_partitions(spark), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
    )
    entries_df, metrics = stage_measured(
        sorted_df.mapInArrow(
            lambda batches: _write_part(batches, tokenizer_bc.value, folder, end_id),
            INDEX_SCHEMA,
        ),
        last_part="coalesce(max(part), 0)",
    )
    file_offsets_df = (
        entries_df.groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
        .selectExpr("part", "sum(size) OVER (ORDER BY part) - size AS tokens_before")
    )
    if metrics["last_part"] < _MAX_BROADCAST_FILES:
        file_offsets_df = broadcast(file_offsets_df)
    index_df = entries_df.join(file_offsets_df, "part").withColumn(
        "start", expr("tokens_before + start")
    )
    with storage.new_folder(folder, ".draft") as staging_dir:
        index_df.select(*entries_df.columns).write.parquet(f"{staging_dir}/index")
        storage.publish(f"{staging_dir}/index", f"{folder}/index")
    return read_index(spark, folder)


def read_index(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read each record's ``doc_id``, file ``part``, byte ``offset``, ``length`` and token count.

    ``start`` is the total token count of all preceding records. With ``shuffle_seed``, rows are
    returned in a random order that is reproducible across runs.
    """
    index_df = read_parquet(spark, INDEX_SCHEMA, f"{folder}/index")
    if shuffle_seed is None:
        return index_df
    return index_df.orderBy(
        deterministic_uniform(shuffle_seed, col("part"), col("offset"))
    )


def read_token_records(
    index_df: DataFrame, folder: str, packed: bool = False
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``token_ids`` for the records in ``index_df``, in its order.

    ``index_df`` may be any subset of the rows from `read_index`. With ``packed``, token ids are
    returned as binary (four bytes per token) instead of an array. A corrupt record fails the job
    with `CorruptRecord`.
    """
    spark = index_df.sparkSession
    folder = Storage(spark, folder).qualified(folder)
    ship_library(spark)
    return index_df.select("part", "offset", "length", "start").mapInArrow(
        lambda batches: chain.from_iterable(
            _read_record_batches(batch, folder, packed) for batch in batches
        ),
        f"doc_id bigint, start bigint, token_ids {'binary' if packed else 'array<int>'}",
    )


def _resolve_records_dir(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and records path for a Hadoop-qualified directory."""
    scheme, _, path = folder.partition(":")
    uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}/records"
    return fs.FileSystem.from_uri(uri)


def _file_name(part: int) -> str:
    return f"part-{part:07d}.bin"


def _write_part(
    batches: Iterator[pa.RecordBatch],
    tokenizer: FileTokenizer,
    folder: str,
    end_id: int | None,
) -> Iterator[pa.RecordBatch]:
    """Write one part file and yield its index entries, with ``start`` relative to that file."""
    slices = (batch[rows] for batch in batches for rows in slice_by_size(batch["text"]))
    first_slice = next(slices, None)
    if first_slice is None:
        return
    filesystem, records_dir = _resolve_records_dir(folder)
    part = TaskContext.get().partitionId()
    temp_path = f"{records_dir}/.draft-{uuid.uuid4().hex}"
    n_bytes = n_tokens = 0
    with filesystem.open_output_stream(temp_path) as stream:
        for docs in chain([first_slice], slices):
            ids, offsets = flatten_lists(tokenizer.encode(docs["text"]))
            if end_id is not None:
                ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + range(
                    len(offsets)
                )
            records = list(
                map(_record, docs["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]))
            )
            stream.write(b"".join(records))
            byte_offsets = lengths_to_offsets([len(record) for record in records])
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "part": np.full(len(docs), part, np.int32),
                    "offset": n_bytes + byte_offsets[:-1],
                    "length": np.diff(byte_offsets),
                    "start": n_tokens + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
            )
            n_bytes, n_tokens = n_bytes + byte_offsets[-1], n_tokens + offsets[-1]
    filesystem.move(temp_path, f"{records_dir}/{_file_name(part)}")


def _record(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    header = _PAYLOAD_HEAD.pack(doc_id or 0, doc_id is not None, width)
    return frame(header + ids.astype(f"<u{width}").tobytes())


def _read_record_batches(
    entries: pa.RecordBatch, folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    """Read records in chunks of a few megabytes, opening each file once per chunk."""
    filesystem, records_dir = _resolve_records_dir(folder)
    parts, offsets, lengths = (
        entries[name].to_pylist() for name in ("part", "offset", "length")
    )
    chunk_ids = lengths_to_offsets(lengths)[:-1] // SLICE_SIZE
    for _, chunk_rows in groupby(range(len(entries)), chunk_ids.__getitem__):
        payloads = dict.fromkeys(chunk_rows, b"")
        for part, rows in groupby(
            sorted(payloads, key=parts.__getitem__), parts.__getitem__
        ):
            with filesystem.open_input_file(
                f"{records_dir}/{_file_name(part)}"
            ) as file:
                for row in rows:
                    payloads[row] = decode_record(
                        file.read_at(lengths[row], offsets[row])
                    )
        doc_ids, sequences = zip(*map(_parse_payload, payloads.values()))
        if packed:
            token_ids = pa.array([ids.tobytes() for ids in sequences], pa.binary())
        else:
            token_ids = to_list_array(
                np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
            )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": entries["start"].take(list(payloads)),
                "token_ids": token_ids,
            }
        )


def _parse_payload(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, width = _PAYLOAD_HEAD.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=_PAYLOAD_HEAD.size)
    return doc_id if has_id else None, ids.astype("<i4")
