"""Keep the schema's six secondary indexes in sync with the tables of a namespace.

An index is a copy of its table, stored in the `keyed_lookup` format as a few segments::

    _indexes/<table>.<column>/<n>/                a segment: rows from a subset of the table's files
    _indexes/<table>.<column>/_journal/<n>.json   those files, and the earlier segments still in use

Table files are immutable: jobs only add files or replace them with newly named ones. A segment is
therefore valid as long as all its files belong to the table. A refresh indexes only the files that
no valid segment covers. Until then, lookups scan those files, so results are never stale.

Nothing is deleted automatically. Segments not listed in the latest journal entry may be removed.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from bibliolake.model.layouts import LAYOUTS, LOOKUP_COLUMNS
from bibliolake.operators.skew import lookup
from bibliolake.runtime.frames import create_literal_df, estimate_input_bytes, union_all
from bibliolake.runtime.journal import Journal
from bibliolake.runtime.parallel import map_concurrently
from bibliolake.runtime.scratch import read_parquet
from bibliolake.sinks.keyed_lookup import lookup_by_key, write_lookup_table
from bibliolake.sinks.warehouse import BATCH_COLUMN, Warehouse

_BYTES_PER_BUCKET = 64 << 20

# A segment is compacted into the next one unless it is at least this many times as large. This
# keeps both the segment count and the write amplification logarithmic.
_GROWTH_FACTOR = 2


@dataclass(frozen=True)
class _IndexSegment:
    number: int
    files: frozenset[str]
    n_bytes: int


class SecondaryIndex:
    """An index on one text column of a table. Concurrent refreshes are not supported."""

    def __init__(self, warehouse: Warehouse, table: str, column: str):
        if column not in LAYOUTS[table].text_columns:
            raise ValueError(f"{table} has no text column {column}")
        self._spark = warehouse.spark
        self._warehouse = warehouse
        self._table, self._column = table, column
        self._folder = f"{warehouse.location}/_indexes/{table}.{column}"
        self._journal = Journal(self._spark, f"{self._folder}/_journal")

    def refresh(self) -> tuple[int, int]:
        """Index all unindexed files; return the number of files read and of active segments.

        An interrupted refresh leaves the index unchanged, and the next one overwrites its output.
        """
        segments, files = self._coverage()
        if not files:
            return 0, len(segments)
        n_bytes = estimate_input_bytes(self._rows_in(files))
        while segments and segments[-1].n_bytes < _GROWTH_FACTOR * n_bytes:
            last_segment = segments.pop()
            files = files | last_segment.files
            n_bytes = n_bytes + last_segment.n_bytes
        segment_id = self._journal.next_number()
        n_buckets = n_bytes // _BYTES_PER_BUCKET + 1
        write_lookup_table(
            self._rows_in(files),
            self._column,
            f"{self._folder}/{segment_id}",
            n_buckets,
        )
        active_ids = [*(segment.number for segment in segments), segment_id]
        self._journal.record(
            segment_id,
            {"files": sorted(files), "n_bytes": n_bytes, "in_use": active_ids},
        )
        return len(files), len(active_ids)

    def find(self, requests: DataFrame) -> DataFrame:
        """Join ``requests`` to the table on the indexed column.

        ``requests`` must share only that column with the table. It is evaluated multiple times.
        """
        segments, unindexed_files = self._coverage()
        segment_dirs = (f"{self._folder}/{segment.number}" for segment in segments)
        results = [
            lookup_by_key(self._spark, segment_dir, requests)
            for segment_dir in segment_dirs
        ]
        if unindexed_files or not results:
            results.append(
                lookup(requests, self._rows_in(unindexed_files), self._column)
            )
        return union_all(results)

    def _coverage(self) -> tuple[list[_IndexSegment], frozenset[str]]:
        """Return the valid segments, oldest first, and the table files that none of them covers."""
        files = frozenset(self._warehouse.table(self._table).inputFiles())
        active_ids = (self._journal.latest() or {"in_use": []})["in_use"]
        valid_segments = [
            segment
            for segment in map(self._segment, active_ids)
            if segment.files <= files
        ]
        return valid_segments, files.difference(
            *(segment.files for segment in valid_segments)
        )

    def _segment(self, segment_id: int) -> _IndexSegment:
        entry = self._journal.entry(segment_id)
        return _IndexSegment(segment_id, frozenset(entry["files"]), entry["n_bytes"])

    def _rows_in(self, files: Collection[str]) -> DataFrame:
        table = self._warehouse.table(self._table).drop(BATCH_COLUMN)
        if not files:
            return table.limit(0)
        return read_parquet(self._spark, table.schema, *map(unquote, files))


def refresh_indexes(spark: SparkSession, namespace: str) -> DataFrame:
    """Refresh the schema's indexes on the namespace's tables and return one report row per index."""
    warehouse = Warehouse(spark, namespace)
    tables = warehouse.table_names()
    index_specs = [
        (table, column) for table, column in LOOKUP_COLUMNS if table in tables
    ]
    rows = map_concurrently(
        spark,
        lambda spec: (*spec, *SecondaryIndex(warehouse, *spec).refresh()),
        index_specs,
    )
    schema = "table_name string, key_column string, n_files_read int, n_segments int"
    return create_literal_df(spark, rows, schema)
