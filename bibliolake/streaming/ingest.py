"""Streaming versions of the archive, flatten and load jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from bibliolake.functions.conversion import to_int
from bibliolake.functions.text import non_blank
from bibliolake.model.entities import ENTITIES, MIXED, WORKS, Entity, KeepPolicy
from bibliolake.model.layouts import LAYOUTS
from bibliolake.operators.records import (
    filter_malformed_lines,
    parse_lines,
    parse_records,
    filter_valid_records,
)
from bibliolake.operators.unnest import row_count_in_record, flatten_to_typed_rows
from bibliolake.operators.versions import FILE_ORDER, drop_blank_ids, min_row_per_key
from bibliolake.plans.archiving import write_lines
from bibliolake.plans.load import LoadLedger
from bibliolake.runtime.frames import union_all
from bibliolake.runtime.storage import Storage
from bibliolake.sinks.versioned import TableChange, VersionedTables
from bibliolake.sinks.warehouse import Warehouse
from bibliolake.sources.archive import Archive
from bibliolake.sources.csv_folder import unit_from_file
from bibliolake.sources.snapshot import SnapshotFile, list_snapshot_files
from bibliolake.streaming.arrivals import (
    read_file_stream,
    read_archive_stream,
    collect_batch_files,
    start_foreach_batch,
    start_versioned_sink,
)

FIRST_SEEN_ENTITIES = [
    entity for entity in ENTITIES.values() if entity.keep is KeepPolicy.FIRST
]


def start_archiving(
    spark: SparkSession,
    snapshot_dir: str,
    archive_dir: str,
    entity: Entity,
    interval: str | None = None,
) -> StreamingQuery:
    """Append an entity's incoming gzip files to an archive that downstream streams can read.

    Each batch is published with a single rename, so readers never see a partial file. Spark's file
    source ignores names starting with an underscore, so such files raise an error instead of being
    silently skipped.
    """
    table_path = Archive(spark, archive_dir).lines_path(entity)
    storage = Storage(spark, table_path)

    def check_no_hidden_files() -> None:
        if Storage(spark, snapshot_dir).exists(snapshot_dir):
            for file in list_snapshot_files(spark, snapshot_dir, entity):
                if "/_" in file.file_path:
                    raise ValueError(
                        f"a stream cannot read {file.file_path}; give it another name"
                    )

    def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        check_no_hidden_files()
        batch_path = f"{table_path}/batch={batch_id}"
        if storage.exists(batch_path):
            return
        files = [
            SnapshotFile(
                entity.name, "/".join(entry.path.split("/")[-4:]), shard, entry
            )
            for shard, entry in enumerate(collect_batch_files(batch_df))
        ]
        with storage.new_folder(archive_dir, "_drafts") as staging_dir:
            write_lines(spark, files, f"{staging_dir}/lines")
            storage.publish(f"{staging_dir}/lines", batch_path)

    if storage.exists(f"{table_path}/_SUCCESS"):
        raise ValueError(
            f"{table_path} was archived in one go; follow the snapshot into a new archive"
        )
    check_no_hidden_files()
    storage.make_folder(table_path)
    files_df = read_file_stream(spark, f"{snapshot_dir}/data/{entity.name}", depth=1)
    return start_foreach_batch(
        files_df, f"{archive_dir}/_progress/{entity.name}", archive_batch, interval
    )


def start_works_flatten(
    spark: SparkSession, archive_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append incoming works to the twelve typed tables, and malformed lines to ``quarantine``.

    Every row keeps its ``folder_date``. Read the tables through `VersionedTables`.
    """

    def build_appends(
        _tables: VersionedTables, parsed_df: DataFrame
    ) -> dict[str, TableChange]:
        valid_df = filter_valid_records(parsed_df)
        changes = {
            t.name: TableChange(flatten_to_typed_rows(valid_df, t, "folder_date"))
            for t in WORKS.layouts
        }
        return changes | {
            "quarantine": TableChange(filter_malformed_lines(parsed_df, "folder_date"))
        }

    lines_df = read_archive_stream(spark, archive_dir, [WORKS]).drop("entity")
    return start_versioned_sink(
        parse_lines(lines_df, WORKS), output_dir, build_appends, interval
    )


def read_flattened_row_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count the rows written by `start_works_flatten`, per table and folder date."""
    tables = VersionedTables(spark, output_dir)
    table_names = [*(layout.name for layout in WORKS.layouts), "quarantine"]
    combined_df = union_all(
        tables.rows(name).selectExpr(f"'{name}' AS table_name", "folder_date")
        for name in table_names
    )
    return combined_df.groupBy("table_name", "folder_date").agg(
        expr("count(*) AS n_rows")
    )


def start_first_seen(
    spark: SparkSession, archive_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append the first record of each concept, institution, publisher and source to ``first_seen``.

    If files arrive atomically and in path order, these are the records that a batch export keeps.
    They are stored as raw lines. The streaming state tracks every id and when its first record
    arrived, so deduplication never reads the table.
    """
    lines_df = read_archive_stream(
        spark, archive_dir, FIRST_SEEN_ENTITIES, in_order=True
    )
    records_df = drop_blank_ids(
        parse_records(lines_df.selectExpr("*", "line AS record"), MIXED)
    )
    # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
    timestamped_df = records_df.selectExpr("*", "current_timestamp() AS arrival")
    first_seen_df = (
        min_row_per_key(timestamped_df, ["entity", "id"], FILE_ORDER)
        .where("arrival = current_timestamp()")
        .selectExpr("* EXCEPT (arrival, record)", "record AS line")
    )
    return start_versioned_sink(
        first_seen_df,
        output_dir,
        lambda _, batch_df: {"first_seen": TableChange(batch_df)},
        interval,
        reads_once=True,
    )


def read_first_seen_entities(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the source file, name and counts of each record written by `start_first_seen`."""
    lines_df = VersionedTables(spark, output_dir).rows("first_seen").drop("id")
    records_df = parse_records(
        lines_df, MIXED, ["display_name", "works_count", "counts_by_year"]
    )
    return records_df.selectExpr(
        "entity",
        "id AS entity_id",
        "file_path",
        f"{non_blank('display_name')} AS display_name",
        f"{to_int('works_count')} AS works_count",
        f"bigint({row_count_in_record(LAYOUTS['sources_counts_by_year'])}) AS n_yearly_rows",
    )


def start_csv_load(
    spark: SparkSession, csv_dir: str, namespace: str, interval: str | None = None
) -> StreamingQuery:
    """Load each gzip CSV file that lands in ``csv_dir``, atomically and exactly once.

    Results are recorded in the namespace's `LoadLedger`, so files already processed by a resumable
    load are skipped.
    """
    ledger = LoadLedger(spark, namespace)

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if pending_units := ledger.pending(
            [unit_from_file(file) for file in collect_batch_files(batch_df)]
        ):
            ledger.load_batch(pending_units)

    checkpoint_dir = f"{Warehouse(spark, namespace).location}/_progress"
    return start_foreach_batch(
        read_file_stream(spark, csv_dir, depth=0), checkpoint_dir, load_batch, interval
    )
