"""Write lines of text to explicitly named files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from bibliolake.runtime.frames import create_literal_df, get_target_parallelism
from bibliolake.runtime.parallel import map_concurrently
from bibliolake.runtime.storage import Storage
from bibliolake.runtime.task_files import assign_balanced_tasks

# Cuts write time by a third, at the cost of 20% larger files.
FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}

# Maximum number of files for which the file-to-task mapping (one small row each) is broadcast.
_MAX_BROADCAST_ROWS = 1_000_000


def write_text_files(lines_df: DataFrame, output_dir: str) -> None:
    """Write each ``line`` to its ``file_path`` under ``output_dir``, ordered by ``line_no``.

    Paths ending in ``.gz`` are compressed. Each file is a sequential stream, so it is written by a
    single task, using a sort that can spill to disk; large files get a dedicated task. Files are
    published atomically, and existing files are not overwritten.
    """
    spark = lines_df.sparkSession
    storage = Storage(spark, output_dir)
    line_counts = dict(lines_df.groupBy("file_path").count().collect())
    for path in line_counts:
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"{path!r} is not a plain path below the target folder")
    codecs = {path: "gzip" if path.endswith(".gz") else "none" for path in line_counts}

    with storage.new_folder(output_dir, "_drafts") as staging_dir:

        def write_with_codec(codec: str) -> None:
            paths = [path for path in codecs if codecs[path] == codec]
            n_tasks = min(len(paths), get_target_parallelism(spark))
            task_ids = assign_balanced_tasks(
                [line_counts[path] for path in paths], n_tasks
            )
            files_df = create_literal_df(
                spark,
                zip(range(len(paths)), paths, task_ids),
                "file int, file_path string, task int",
            )
            (
                lines_df.join(
                    (
                        broadcast(files_df)
                        if len(paths) <= _MAX_BROADCAST_ROWS
                        else files_df
                    ),
                    "file_path",
                )
                .repartitionById(n_tasks, "task")
                .sortWithinPartitions("file", "line_no")
                .select("file", "line")
                .write.options(maxRecordsPerFile=0, **FAST_GZIP_OPTIONS)
                .partitionBy("file")
                .text(f"{staging_dir}/{codec}", compression=codec, lineSep="\n")
            )

            def publish_file(file_id: int) -> None:
                (staged_file,) = storage.entries(
                    f"{staging_dir}/{codec}/file={file_id}"
                )
                storage.publish(staged_file.path, f"{output_dir}/{paths[file_id]}")

            map_concurrently(spark, publish_file, range(len(paths)))

        map_concurrently(spark, write_with_codec, set(codecs.values()))
