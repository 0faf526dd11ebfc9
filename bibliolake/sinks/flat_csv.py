"""Write tables as single named gzip CSV files in one flat directory.

Concatenated gzip streams form a valid gzip stream. Executors therefore format and compress a
table's rows in parallel as usual, and each output file is assembled from a header and those part
files. The concatenation task only copies compressed bytes, so no rows are shuffled.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bibliolake.model.entities import WORKS
from bibliolake.model.layouts import LAYOUTS, TableLayout
from bibliolake.runtime.storage import FileEntry, Storage
from bibliolake.runtime.task_files import (
    distribute_files_by_size,
    located,
    register_pickle_by_value,
)
from bibliolake.sinks.csv_tables import write_headerless_csv
from bibliolake.sources.manifest import ExportManifest

_MAX_NAMES_SHOWN = 5


class UnexpectedFilesError(FileExistsError):
    """Raised when a directory has gzip files (``names``) that the export would not overwrite."""

    def __init__(self, csv_dir: str, names: list[str], n_published: int):
        self.names = names
        super().__init__(
            f"{csv_dir} holds {len(names)} gzip files that this export would not replace,"
            f" {n_published} of them from an earlier one, such as"
            f" {', '.join(names[:_MAX_NAMES_SHOWN])}; remove them or export to another folder"
        )


class FlatCsvWriter:
    """Stages part files in ``parts_dir`` until `finish` concatenates them into ``csv_dir``.

    Fails fast if ``csv_dir`` contains other gzip files: a loader would read them along with the
    export, and this writer must not delete files it does not own.
    """

    def __init__(
        self, spark: SparkSession, csv_dir: str, parts_dir: str, n_works_files: int
    ):
        storage = Storage(spark, csv_dir)
        self._spark = spark
        self._csv_dir = storage.qualified(csv_dir)
        self._parts_dir = parts_dir
        self._manifest = ExportManifest(spark, csv_dir)
        self._parts: dict[str, list[FileEntry]] = defaultdict(list)
        self._layouts = {
            _shard_file_name(layout, shard): layout
            for layout in LAYOUTS.values()
            for shard in range(n_works_files if layout.entity == WORKS.name else 1)
        }
        existing = [entry.name for entry in storage.entries(csv_dir)]
        if LAYOUTS.keys() & existing:
            raise FileExistsError(
                f"{csv_dir} holds an export with a folder for each table"
            )
        unexpected = [
            name
            for name in existing
            if name.endswith(".gz") and name not in self._layouts
        ]
        if unexpected:
            raise UnexpectedFilesError(
                csv_dir, unexpected, len(self._manifest.files().keys() & unexpected)
            )
        storage.make_folder(csv_dir)

    def add(self, layout: TableLayout, df: DataFrame) -> None:
        """Stage a batch of a table's text rows. ``df`` must include a ``shard`` column."""
        batch_dir = f"{self._parts_dir}/{uuid.uuid4().hex}"
        write_headerless_csv(df, batch_dir)
        storage = Storage(self._spark, batch_dir)
        for entry in storage.entries(batch_dir):
            if entry.is_folder:
                name = _shard_file_name(layout, int(entry.name.partition("=")[2]))
                self._parts[name] += storage.entries(entry.path)

    def finish(self) -> None:
        """Write all output files, overwriting existing ones. Empty files still get a header."""
        files = [
            (name, ",".join(layout.header), [part.path for part in self._parts[name]])
            for name, layout in self._layouts.items()
        ]
        sizes = [sum(part.size for part in self._parts[name]) for name in self._layouts]
        schema = "name string, header string, parts array<string>"
        files_df = distribute_files_by_size(self._spark, files, schema, sizes)
        self._manifest.announce(self._layouts)
        file_stats_df = files_df.mapInArrow(
            partial(_concat_part_files, self._csv_dir),
            "name string, size bigint, crc32 bigint",
        )
        self._manifest.confirm(
            {
                name: {"size": size, "crc32": crc32}
                for name, size, crc32 in sorted(file_stats_df.collect())
            }
        )


def _shard_file_name(layout: TableLayout, shard: int) -> str:
    return f"{layout.name}{f'_{shard}' if layout.entity == WORKS.name else ''}.csv.gz"


def _concat_part_files(
    csv_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each output file's header and parts, yielding its name, size and CRC32.

    Each file is written to a temporary path and then renamed, so task retries are safe.
    """
    filesystem, output_dir = located(csv_dir)
    for batch in batches:
        for name, header, part_paths in zip(*batch.to_pydict().values()):
            temp_path = f"{output_dir}/.draft-{uuid.uuid4().hex}"
            size = 0
            crc32 = 0
            with filesystem.open_output_stream(temp_path) as output:
                for chunk in _content(header, part_paths):
                    size, crc32 = size + output.write(chunk), zlib.crc32(chunk, crc32)
            filesystem.move(temp_path, f"{output_dir}/{name}")
            yield pa.record_batch({"name": [name], "size": [size], "crc32": [crc32]})


def _content(header: str, part_paths: list[str]) -> Iterator[bytes]:
    yield gzip.compress(f"{header}\n".encode(), mtime=0)
    for filesystem, path in map(located, part_paths):
        with filesystem.open_input_stream(path, compression=None) as stream:
            yield from iter(partial(stream.read, 1 << 22), b"")


register_pickle_by_value(__name__)
