"""Store web pages as WARC records in seekable Zstandard bundles, with deduplicated payloads.

A dataset directory contains ``bundles/*.warc.zst`` and the Parquet table ``index``, which maps each
record id to its bundle, frame and offset within that frame. Each bundle's seek table locates its
frames, so fetching a record reads only one frame, and many tasks can read a bundle in parallel.

Each task attempt writes uniquely named bundles to a staging directory. Only bundles referenced by
the committed index are published, followed by the index, so a lost executor leaves no orphan files.
See `warc_recovery` for recovering a directory with a missing index or damaged bundles.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bibliolake.llm.arrays import slice_by_size
from bibliolake.llm.columns import column
from bibliolake.llm.seekable_zstd import SeekableReader, SeekableWriter
from bibliolake.llm.warc_records import RESPONSE, format_record, parse_record
from bibliolake.llm.workers import ship_library
from bibliolake.operators.skew import lookup
from bibliolake.runtime.frames import create_literal_df, get_target_parallelism
from bibliolake.runtime.scratch import read_parquet, stage, store
from bibliolake.runtime.storage import Storage
from bibliolake.runtime.task_files import located

_SUFFIX = ".warc.zst"

# Scans assign this many consecutive frames to a task at a time, to share one seek table read.
FRAMES_PER_READ = 32

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "original_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "original_id": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 1 << 30,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per row, dated ``captured_at`` (default: now), and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by SHA-256: the row with the largest
    id, then the largest url, is written as a response and the others as revisits; nulls sort
    lowest. Null html becomes an empty payload, and an oversized payload gets its own frame. An
    empty url is read back as null, and url characters outside visible ASCII are percent-encoded.

    Record ids are derived from the id, url and payload, so duplicate rows produce duplicate
    records. Other columns are ignored, and empty input produces an empty index. ``pages`` is
    scanned twice. Raises `FileExistsError` if ``folder`` already has bundles.
    """
    spark = pages.sparkSession
    storage = Storage(spark, folder)
    folder = storage.qualified(folder)
    if storage.exists(f"{folder}/bundles"):
        raise FileExistsError(f"{folder} already holds WARC bundles")
    ship_library(spark)
    normalised_df = pages.select(
        column(id_col).cast("long").alias("page_id"),
        make_valid_utf8(column(url_col).cast("string")).alias("url"),
        coalesce(column(html_col).cast("binary"), lit(b"")).alias("payload"),
    )
    records_df = _mark_revisits(normalised_df, min_revisit_bytes)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    with storage.new_folder(folder, "draft") as staging_dir:
        for name in ("attempts", "bundles"):
            storage.make_folder(f"{staging_dir}/{name}")
        writer = _BundleWriter(staging_dir, date, frame_bytes, bundle_bytes)
        entries_df = records_df.mapInArrow(
            writer.write, from_arrow_schema(INDEX_SCHEMA)
        )
        index_df = store(entries_df, f"{staging_dir}/index")
        index_df.select("bundle").distinct().mapInArrow(
            writer.keep, "bundle string"
        ).count()
        for name in ("bundles", "index"):
            storage.publish(f"{staging_dir}/{name}", f"{folder}/{name}")
    return read_warc_index(spark, folder)


def read_warc_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``record_id`` with its ``page_id``, ``bundle``, ``frame`` and in-frame ``offset``.

    ``original_id`` is the id of the record a revisit refers to, and is null for responses.
    """
    return read_parquet(spark, from_arrow_schema(INDEX_SCHEMA), f"{folder}/index")


def fetch_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for any subset of `read_warc_index` rows, reading only their frames.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload even for
    revisits, whose ``payload`` is null; see `fetch_pages`. Corrupt data fails the job.
    """
    return _read_records_at(index_df.select("bundle", "frame", "offset"), folder)


def fetch_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for any subset of `read_warc_index` rows, each with its full ``payload``.

    Responses referenced by the selected revisits are looked up in the index and read once each,
    whether or not they were selected. Reads are grouped by frame regardless of input order or
    partitioning. Duplicate entries produce duplicate records, and empty input produces no rows.
    """
    spark = index_df.sparkSession

    def fetch_by_frame(places: DataFrame) -> DataFrame:
        partitioned_df = places.repartition(
            get_target_parallelism(spark), "bundle", "frame"
        )
        return stage(
            fetch_records(
                partitioned_df.sortWithinPartitions("bundle", "frame"), folder
            )
        )

    records_df = fetch_by_frame(index_df)
    original_ids_df = (
        records_df.selectExpr("original_id AS record_id").dropna().distinct()
    )
    originals_df = read_warc_index(spark, folder).join(
        original_ids_df, "record_id", "left_semi"
    )
    return resolve_revisits(
        records_df, fetch_by_frame(originals_df.dropDuplicates(["record_id"]))
    )


def scan_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records using seek tables instead of the index, in the `fetch_records` schema."""
    return _read_records_at(
        list_frames(spark, folder).selectExpr("*", "int(NULL) AS offset"), folder
    )


def list_frames(spark: SparkSession, folder: str) -> DataFrame:
    """List each ``bundle`` and ``frame`` from the seek tables, partitioned by frame range."""
    dir_entries = Storage(spark, folder).entries(f"{folder}/bundles")
    bundles = [
        (entry.name, entry.path)
        for entry in dir_entries
        if entry.name.endswith(_SUFFIX)
    ]
    ship_library(spark)
    last_frame_expr = f"least(first + {FRAMES_PER_READ}, n_frames) - 1"
    return (
        create_literal_df(spark, bundles, "bundle string, path string")
        .mapInArrow(_count_frames, "bundle string, n_frames bigint")
        .selectExpr(
            "*", f"explode(sequence(0, n_frames - 1, {FRAMES_PER_READ})) AS first"
        )
        .repartition(get_target_parallelism(spark), "bundle", "first")
        .selectExpr("bundle", f"explode(sequence(first, {last_frame_expr})) AS frame")
    )


def resolve_revisits(
    records_df: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Join each revisit to its response's payload columns and ``page_id`` (as ``refers_to``).

    ``records_df`` is scanned more than once and may omit ``payload``. Responses are looked up in
    ``among``, which defaults to those in ``records_df``; the joined columns are null for unmatched
    revisits. Skewed join keys (heavily revisited responses) are spread across multiple tasks.
    """
    payload_cols = [name for name in records_df.columns if name.startswith("payload")]
    is_response = col("record_type") == RESPONSE
    responses_df = records_df.where(is_response)
    revisits_df = records_df.where(~is_response).drop(*payload_cols)
    originals_df = (
        (responses_df if among is None else among)
        .selectExpr("record_id AS original_id", "page_id AS refers_to", *payload_cols)
        .join(revisits_df.select("original_id").distinct(), "original_id", "left_semi")
        .distinct()
    )
    resolved_df = lookup(revisits_df, originals_df, "original_id", "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``record_id`` and, for revisits, ``original``. Aggregates digests, never payloads."""
    id_hash_expr = "sha2(to_json(struct(page_id, url, digest)), 256)"
    # Format as a version 8 UUID, the version intended for ids derived from a custom hash.
    pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    replacement = "urn:uuid:$1-$2-8$3-8$4-$5"
    hashed_df = pages.withColumn("digest", unhex(sha2("payload", 256))).withColumn(
        "record_id", regexp_replace(expr(id_hash_expr), pattern, replacement)
    )
    large_pages_df = stage(
        hashed_df.where(length("payload") >= min_revisit_bytes).drop("payload")
    )
    originals_df = stage(
        large_pages_df.groupBy("digest")
        .agg(
            expr("max(struct(page_id, url, record_id)) AS original"),
            expr("count(*) AS n"),
        )
        .where("n > 1")
        .drop("n")
    )
    # Small payloads never match, so key them by record id to avoid skew from identical payloads.
    join_key = when(length("payload") >= min_revisit_bytes, col("digest"))
    keyed_df = hashed_df.withColumn(
        "digest", join_key.otherwise(col("record_id").cast("binary"))
    )
    return lookup(
        keyed_df, originals_df, "digest", "left", keys_like=large_pages_df
    ).selectExpr(
        "record_id",
        *pages.columns,
        "if(original.record_id != record_id, original, NULL) AS original",
    )


@dataclass(frozen=True)
class _BundleWriter:
    draft: str
    date: str
    frame_bytes: int
    bundle_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a partition's rows to as many bundles as needed, and yield their index entries."""
        slices = (
            batch[rows] for batch in batches for rows in slice_by_size(batch["payload"])
        )
        pages = chain.from_iterable(rows.to_pylist() for rows in slices)
        for first_page in pages:
            entries = self._fill_bundle(chain([first_page], pages))
            for _, frame_entries in groupby(entries, itemgetter("frame")):
                yield pa.RecordBatch.from_pylist(list(frame_entries), INDEX_SCHEMA)

    def keep(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Commit the listed bundles, leaving those from failed attempts behind. Idempotent."""
        filesystem, staging_dir = located(self.draft)
        for batch in batches:
            for name in batch["bundle"].to_pylist():
                if (
                    filesystem.get_file_info(f"{staging_dir}/bundles/{name}").type
                    == fs.FileType.NotFound
                ):
                    filesystem.move(
                        f"{staging_dir}/attempts/{name}",
                        f"{staging_dir}/bundles/{name}",
                    )
            yield batch

    def _fill_bundle(self, pages: Iterator[dict]) -> Iterator[dict]:
        filesystem, staging_dir = located(self.draft)
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{_SUFFIX}"
        with filesystem.open_output_stream(
            f"{staging_dir}/attempts/{name}", compression=None
        ) as stream:
            writer = SeekableWriter(stream, self.frame_bytes)
            for page in pages:
                frame, offset = writer.add(format_record(**page, date=self.date))
                yield {
                    "record_id": page["record_id"],
                    "page_id": page["page_id"],
                    "original_id": page["original"] and page["original"]["record_id"],
                    "bundle": name,
                    "frame": frame,
                    "offset": offset,
                }
                if writer.n_bytes >= self.bundle_bytes:
                    break
            writer.finish()


def _count_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_frame_count(path: str) -> int:
        filesystem, path = located(path)
        with filesystem.open_input_file(path) as file:
            return len(SeekableReader(file))

    for batch in batches:
        counts = pa.array(map(read_frame_count, batch["path"].to_pylist()), pa.int64())
        yield pa.record_batch({"bundle": batch["bundle"], "n_frames": counts})


def _read_records_at(places: DataFrame, folder: str) -> DataFrame:
    """Read the record at each ``bundle``, ``frame`` and ``offset``.

    A null offset reads every record in the frame.
    """
    folder = Storage(places.sparkSession, folder).qualified(folder)
    ship_library(places.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, bundles_dir = located(f"{folder}/bundles")
        for batch in batches:
            sorted_entries = sorted(
                batch.to_pylist(), key=itemgetter("bundle", "frame")
            )
            for name, bundle_entries in groupby(sorted_entries, itemgetter("bundle")):
                with filesystem.open_input_file(f"{bundles_dir}/{name}") as file:
                    reader = SeekableReader(file)
                    for frame, frame_entries in groupby(
                        bundle_entries, itemgetter("frame")
                    ):
                        records = _iter_frame_records(
                            reader.frame(frame), [e["offset"] for e in frame_entries]
                        )
                        yield pa.RecordBatch.from_pylist(list(records), _RECORD_SCHEMA)

    return places.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _iter_frame_records(frame: bytes, offsets: list[int | None]) -> Iterator[dict]:
    for offset in offsets:
        record, end = parse_record(frame, offset or 0)
        yield record
        while offset is None and end < len(frame):
            record, end = parse_record(frame, end)
            yield record
