"""Recovery tools for WARC archives with a missing index or corrupt data.

Frames are independent, so corruption affects only the records in the corrupt frame and the revisit
records that refer to them. The index is derived entirely from the bundles and can always be rebuilt.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, sort_array
from pyspark.sql.pandas.types import from_arrow_schema

from bibliolake.llm.seekable_zstd import CorruptBundleError, SeekableReader
from bibliolake.llm.warc import (
    FRAMES_PER_READ,
    INDEX_SCHEMA,
    list_frames,
    read_warc_index,
)
from bibliolake.llm.warc_records import parse_record
from bibliolake.llm.workers import ship_library
from bibliolake.operators.skew import lookup
from bibliolake.runtime.frames import get_target_parallelism
from bibliolake.runtime.scratch import stage, store
from bibliolake.runtime.storage import Storage
from bibliolake.runtime.task_files import located

_FAULT_SCHEMA = pa.schema(
    {"bundle": pa.string(), "frame": pa.int32(), "problem": pa.string()}
)


def rebuild_index(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild, write and return the index for a folder that contains only bundles.

    Use this when the bundles were copied without the index, or a job stopped just before publishing
    it. Raises ``FileExistsError`` if the folder already has an index. Corrupt data fails the job.
    """
    storage = Storage(spark, folder)
    folder = storage.qualified(folder)
    if storage.exists(f"{folder}/index"):
        raise FileExistsError(f"{folder} already has an index")
    if not storage.exists(f"{folder}/bundles"):
        raise FileNotFoundError(f"{folder} holds no WARC bundles")
    index_df = list_frames(spark, folder).mapInArrow(
        partial(_index_frames, folder), from_arrow_schema(INDEX_SCHEMA)
    )
    with storage.new_folder(folder, "draft") as staging_dir:
        store(index_df, f"{staging_dir}/index")
        storage.publish(f"{staging_dir}/index", f"{folder}/index")
    return read_warc_index(spark, folder)


def find_unreadable_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the index entries whose pages cannot be fetched, with a ``problem`` column.

    The problem is ``missing_bundle``, ``damaged_seek_table`` or ``damaged_frame``, or
    ``lost_response`` for an intact revisit record whose original is unreadable. `fetch_pages`
    succeeds for every other ``record_id``. Each frame is verified once, in parallel across tasks.
    An intact or empty archive returns no rows.
    """
    folder = Storage(spark, folder).qualified(folder)
    ship_library(spark)
    index_df = read_warc_index(spark, folder)
    join_keys = ["bundle", "frame"]
    faults_df = stage(
        index_df.groupBy("bundle", expr(f"frame DIV {FRAMES_PER_READ} AS run"))
        .agg(sort_array(collect_set("frame")).alias("frames"))
        .repartition(get_target_parallelism(spark), "run", "bundle")
        .mapInArrow(partial(_verify_frames, folder), from_arrow_schema(_FAULT_SCHEMA))
    )
    corrupt_df = stage(index_df.join(faults_df, join_keys))
    revisits_df = index_df.where("original_id IS NOT NULL")
    lost_originals_df = corrupt_df.selectExpr(
        "record_id AS original_id", "'lost_response' AS problem"
    ).distinct()
    intact_revisits_df = revisits_df.join(faults_df, join_keys, "left_anti")
    orphaned_df = lookup(
        intact_revisits_df, lost_originals_df, "original_id", keys_like=revisits_df
    )
    return corrupt_df.unionByName(orphaned_df).select(*index_df.columns, "problem")


def _index_frames(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def parse_entries(location: dict, content: bytes) -> Iterator[dict]:
        offset = 0
        while offset < len(content):
            record, end = parse_record(content, offset)
            yield record | location | {"offset": offset}
            offset = end

    filesystem, bundles_dir = located(f"{folder}/bundles")
    locations = (location for batch in batches for location in batch.to_pylist())
    for bundle_name, bundle_locations in groupby(locations, itemgetter("bundle")):
        with filesystem.open_input_file(f"{bundles_dir}/{bundle_name}") as file:
            reader = SeekableReader(file)
            for location in bundle_locations:
                entries = list(parse_entries(location, reader.frame(location["frame"])))
                yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)


def _verify_frames(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the unreadable frames. A storage outage fails the task and is not reported as corruption."""

    def find_problems(bundle_name: str, frames: list[int]) -> dict[int, str]:
        try:
            with filesystem.open_input_file(f"{bundles_dir}/{bundle_name}") as file:
                reader = SeekableReader(file)
                return {
                    frame: "damaged_frame"
                    for frame in frames
                    if not _is_frame_valid(reader, frame)
                }
        except FileNotFoundError:
            return dict.fromkeys(frames, "missing_bundle")
        except CorruptBundleError:
            return dict.fromkeys(frames, "damaged_seek_table")

    filesystem, bundles_dir = located(f"{folder}/bundles")
    for frame_group in (row for batch in batches for row in batch.to_pylist()):
        problems = find_problems(frame_group["bundle"], frame_group["frames"])
        faults = [
            frame_group | {"frame": frame, "problem": problem}
            for frame, problem in problems.items()
        ]
        yield pa.RecordBatch.from_pylist(faults, _FAULT_SCHEMA)


def _is_frame_valid(reader: SeekableReader, frame: int) -> bool:
    try:
        reader.frame(frame)
    except (CorruptBundleError, IndexError):
        return False
    return True
