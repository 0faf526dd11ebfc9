"""Read a list of gzip text files, labelling each line with its source file."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from os.path import commonprefix

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import broadcast

from bibliolake.functions.text import quoted_list
from bibliolake.runtime.frames import (
    get_task_parallelism,
    create_literal_df,
    get_target_parallelism,
    union_all,
)
from bibliolake.runtime.storage import FileEntry, literal_path, short_uri

# Each scan broadcasts its file labels, so longer file lists are split across several scans.
FILES_PER_SCAN = 20_000

# A file is oversized if it exceeds both this size and twice the average input size per core.
OVERSIZED_BYTES = 8 << 20


def get_oversize_threshold(spark: SparkSession, files: Iterable[FileEntry]) -> int:
    """Return the size above which a file processed by a single task would cause a straggler."""
    return max(
        OVERSIZED_BYTES,
        2 * sum(file.size for file in files) // get_task_parallelism(spark),
    )


def read_text_files(
    spark: SparkSession,
    labels: Mapping[FileEntry, tuple],
    label_schema: str,
    in_file_order: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read the files in ``labels`` into their label columns, ``line_no`` and ``line``.

    ``line_no`` is consecutive within a file, but does not necessarily start at 1.

    Gzip is not splittable, so each file is decompressed by a single task. ``in_file_order`` is
    applied in that task, while the file's lines are still contiguous and ordered. Lines from
    oversized files are then repartitioned to parallelize expensive downstream work. Lines from all
    other files are never shuffled.
    """
    if not labels:
        return in_file_order(
            create_literal_df(spark, [], f"{label_schema}, line_no bigint, line string")
        )

    def scan_files(files: list[FileEntry]) -> DataFrame:
        scans = build_labelled_scans(
            spark, {file: labels[file] for file in files}, label_schema, {}
        )
        return union_all(map(in_file_order, scans))

    size_threshold = get_oversize_threshold(spark, labels)
    regular_files = [file for file in labels if file.size <= size_threshold]
    oversized_files = [file for file in labels if file.size > size_threshold]
    scans = [scan_files(regular_files)] if regular_files else []
    if oversized_files:
        scans.append(
            scan_files(oversized_files).repartition(
                2 * get_target_parallelism(spark), "line_no"
            )
        )
    return union_all(scans)


def build_labelled_scans(
    spark: SparkSession,
    labels: Mapping[FileEntry, tuple],
    label_schema: str,
    options: Mapping,
) -> Iterator[DataFrame]:
    """Yield one DataFrame of labelled lines per group of files, using the reader ``options``.

    The schema matches `read_text_files`. Each file's lines stay contiguous and ordered.
    """
    files = list(labels)
    for start in range(0, len(files), FILES_PER_SCAN):
        file_group = files[start : start + FILES_PER_SCAN]
        labels_df = create_literal_df(
            spark,
            [(file.uri, *labels[file]) for file in file_group],
            f"uri string, {label_schema}",
        )
        lines_df = _scan_lines(spark.read.options(**options), file_group).selectExpr(
            "*",
            "_metadata.file_path AS uri",
            "monotonically_increasing_id() AS line_no",
        )
        labelled_df = lines_df.join(broadcast(labels_df), "uri")
        yield labelled_df.selectExpr(*labels_df.columns[1:], "line_no", "value AS line")


def _scan_lines(reader: DataFrameReader, files: Sequence[FileEntry]) -> DataFrame:
    """Read ``files`` through their directories, so Spark doesn't look up each file individually.

    Only subtrees containing requested files are listed, and other files in them are never opened.
    """
    root = commonprefix([file.path for file in files]).rpartition("/")[0]
    relative_parts = (
        file.path.removeprefix(f"{root}/").partition("/") for file in files
    )
    subtrees = {
        f"{root}/{name}" if separator else root for name, separator, _ in relative_parts
    }
    folders = [
        f"{literal_path(folder)}/"
        for folder in ([root] if root in subtrees else subtrees)
    ]
    lines_df = reader.text(sorted(folders), lineSep="\n", recursiveFileLookup=True)
    included_uris = {file.uri for file in files}
    excluded_uris = set(map(short_uri, lines_df.inputFiles())) - included_uris
    if len(excluded_uris) > len(included_uris):
        return lines_df.where(f"_metadata.file_path IN ({quoted_list(included_uris)})")
    return lines_df.where(
        f"_metadata.file_path NOT IN ({quoted_list(['', *excluded_uris])})"
    )
