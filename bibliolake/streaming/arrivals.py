"""Streaming sources for lines and files, and shared helpers for starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bibliolake.model.entities import Entity
from bibliolake.runtime.frames import (
    coalesce_if_small,
    create_literal_df,
    get_target_parallelism,
    union_all,
)
from bibliolake.runtime.scratch import CACHE_BYTES_PER_CORE
from bibliolake.runtime.storage import FileEntry, Storage, literal_path
from bibliolake.sinks.versioned import TableChange, VersionedTables
from bibliolake.sources.archive import LINES_SCHEMA, Archive

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_FILES_PER_CORE = 32

# By default, Spark ignores new files last modified more than a week before the newest one.
_FILE_LISTING_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def _to_exact_glob(path: str) -> str:
    """Return a glob matching only ``path``. Unlike a plain path, it doesn't have to exist yet."""
    parent, _, name = literal_path(path).rpartition("/")
    return f"{parent}/{{{name}}}"


def read_archive_stream(
    spark: SparkSession,
    archive_dir: str,
    entities: Iterable[Entity],
    in_order: bool = False,
) -> DataFrame:
    """Stream the lines appended to an archive, with an ``entity`` column.

    Micro-batches are kept small enough to cache, so one append may span several of them. With
    ``in_order``, each micro-batch reads all available data instead, so a line is never processed
    in an earlier batch than one that arrived before it.
    """
    archive = Archive(spark, archive_dir)
    reader = spark.readStream.schema(LINES_SCHEMA).options(**_FILE_LISTING_OPTIONS)
    if not in_order:
        reader = reader.option(
            "maxBytesPerTrigger", CACHE_BYTES_PER_CORE * get_target_parallelism(spark)
        )
    return union_all(
        reader.parquet(_to_exact_glob(archive.lines_path(entity))).selectExpr(
            f"'{entity.name}' AS entity", "*"
        )
        for entity in entities
    )


def read_file_stream(spark: SparkSession, input_dir: str, depth: int) -> DataFrame:
    """Stream the URIs and sizes of gzip files that arrive ``depth`` levels below ``input_dir``.

    Files must appear atomically, and Spark ignores names starting with an underscore. Use
    `collect_batch_files` to list the files in a micro-batch.
    """
    root = Storage(spark, input_dir).qualified(input_dir)
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(**_FILE_LISTING_OPTIONS)
        .option("maxFilesPerTrigger", _FILES_PER_CORE * get_target_parallelism(spark))
        .load(_to_exact_glob(root))
    )
    path_filter = f"endswith(path, '.gz') AND regexp_count(path, '/') = {root.count('/') + depth + 1}"
    return files_df.where(path_filter).selectExpr(
        "_metadata.file_path AS uri", "length"
    )


def collect_batch_files(batch_df: DataFrame) -> list[FileEntry]:
    """Collect the files in a micro-batch from `read_file_stream`, which caps the batch size."""
    return [FileEntry(file.uri, file.length) for file in sorted(batch_df.collect())]


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    The query triggers once per ``interval``. Without one, it processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def start_versioned_sink(
    stream_df: DataFrame,
    output_dir: str,
    compute_changes: Callable[[VersionedTables, DataFrame], Mapping[str, TableChange]],
    interval: str | None,
    reads_once: bool = False,
) -> StreamingQuery:
    """Commit each micro-batch's changes to the tables in ``output_dir``, exactly once.

    Each batch maps to one table version (step), so batches replayed after a failure are detected.
    The checkpoint is stored in the same directory so that it stays with the tables. The batch is
    cached unless ``reads_once`` guarantees that the changes read it exactly once and in full.
    """
    tables = VersionedTables(stream_df.sparkSession, output_dir)
    if tables.is_new:
        empty_df = create_literal_df(
            stream_df.sparkSession, [], stream_df.schema.toDDL()
        )
        tables.declare(compute_changes(tables, empty_df))

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id not in (tables.last_step, tables.last_step + 1):
            raise RuntimeError(
                f"the progress in {output_dir} does not belong to its tables"
            )
        if reads_once and batch_id > tables.last_step:
            tables.commit(compute_changes(tables, batch_df))
            return
        try:
            # Consume replayed batches too: a stateful query only commits state when read in full.
            n_rows = batch_df.persist().count()
            if batch_id > tables.last_step:
                tables.commit(
                    compute_changes(tables, coalesce_if_small(batch_df, n_rows))
                )
        finally:
            batch_df.unpersist()

    return start_foreach_batch(
        stream_df, f"{output_dir}/_progress", commit_batch, interval
    )
