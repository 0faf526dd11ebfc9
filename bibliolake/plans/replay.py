"""Replay an archived delivery through the file-based jobs.

Each function unpacks the archive into scratch space, runs one job on the files and returns control
totals read back from the job's output. This gives a dry run of a delivery without modifying the
real tables. Replay output is temporary and does not outlive the Spark application.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from bibliolake.model.entities import (
    ENTITIES,
    OTHER_ENTITIES,
    CANONICAL_ID_KEY,
    WORKS,
    Entity,
    record_keys,
)
from bibliolake.model.layouts import LAYOUTS, LOOKUP_COLUMNS
from bibliolake.operators.unnest import flatten_to_typed_rows
from bibliolake.operators.versions import get_latest_stored_records
from bibliolake.plans.archiving import unpack_csv, unpack_snapshot
from bibliolake.plans.backup import dump_warehouse, restore_warehouse
from bibliolake.plans.build import build_directly, build_through_csv
from bibliolake.plans.export import (
    export_entities,
    export_flat_csv,
    export_works,
    shard_inventory,
)
from bibliolake.plans.extracts import (
    EXTRACTED_ENTITIES,
    extract_inventory,
    write_country_extracts,
)
from bibliolake.plans.indexes import SecondaryIndex, refresh_indexes
from bibliolake.plans.load import deliver_csv, load_csv
from bibliolake.plans.nesting import (
    WORKS_TABLES,
    append_works,
    document_inventory,
    nest_works,
)
from bibliolake.plans.salvage import salvage_records, build_salvage_report
from bibliolake.plans.screening import REJECTED
from bibliolake.plans.versioned_backup import (
    back_up_warehouse,
    list_versions,
    restore_version,
    diff_versions,
)
from bibliolake.quality.comparison import compare_namespaces
from bibliolake.quality.csv_files import get_routed_records, drop_header_rows
from bibliolake.quality.inventory import (
    column_inventory,
    csv_table_inventory,
    csv_unit_inventory,
    table_inventory,
)
from bibliolake.quality.lines import count_snapshot_lines
from bibliolake.runtime.frames import create_literal_df, union_all
from bibliolake.runtime.parallel import map_concurrently
from bibliolake.runtime.scratch import computed_once, create_scratch_dir, stage
from bibliolake.sinks.database import Database, embedded_database
from bibliolake.sinks.warehouse import Warehouse
from bibliolake.sources.archive import Archive
from bibliolake.sources.csv_folder import list_csv_units
from bibliolake.sources.snapshot import list_snapshot_files
from bibliolake.updates.merges import apply_merges
from bibliolake.updates.releases import DEFAULT_CUTOFF, earlier_release_predicate
from bibliolake.updates.repair import repair_warehouse

_EXPORT_TABLES = ("csv_records", "migrated_records")

_ARCHIVE_BYTES_PER_BUCKET = 256 << 20


def unpack_scratch_snapshot(
    spark: SparkSession,
    archive_dir: str,
    entities: Iterable[Entity] = ENTITIES.values(),
) -> str:
    """Unpack the archive's snapshot files into a scratch directory and return its path."""
    snapshot_dir = create_scratch_dir(spark, "snapshot")
    unpack_snapshot(spark, archive_dir, snapshot_dir, entities)
    return snapshot_dir


def unpack_scratch_csv(
    spark: SparkSession, archive_dir: str, table: str = "csv_records"
) -> str:
    """Unpack the archive's CSV files into a scratch directory and return its path."""
    csv_dir = create_scratch_dir(spark, "csv")
    unpack_csv(spark, archive_dir, csv_dir, table)
    return csv_dir


@contextmanager
def scratch_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a warehouse in a new, empty scratch namespace that is dropped on exit."""
    warehouse = Warehouse(spark, f"replay_{uuid.uuid4().hex}")
    warehouse.create_namespace(create_scratch_dir(spark, "warehouse"))
    try:
        yield warehouse
    finally:
        spark.sql(f"DROP NAMESPACE {warehouse.namespace} CASCADE")


def _get_warehouse_inventory(warehouse: Warehouse) -> DataFrame:
    return table_inventory(warehouse.spark, warehouse.tables())


def scan_snapshot_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report which of a delivery's files are data files, with their line counts by type."""
    snapshot_dir = create_scratch_dir(spark, "snapshot")
    unpack_snapshot(spark, archive_dir, snapshot_dir, with_stray_files=True)
    return count_snapshot_lines(spark, snapshot_dir)


def flatten_works_to_csv(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Export works to CSV and return row, empty-field and character counts per table and shard."""
    snapshot_dir = unpack_scratch_snapshot(spark, archive_dir, [WORKS])
    csv_dir = create_scratch_dir(spark, "csv")
    export_works(spark, snapshot_dir, csv_dir, quarantine=True)
    return shard_inventory(spark, csv_dir).selectExpr(
        "table_name", "shard", "file_path", "n_rows", "n_empty", "text_chars"
    )


def flatten_entities_to_csv(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Export all entities except works to CSV.

    Returns row, parent id, empty-field and character counts per table.
    """
    snapshot_dir = unpack_scratch_snapshot(spark, archive_dir, OTHER_ENTITIES)
    csv_dir = create_scratch_dir(spark, "csv")
    export_entities(spark, snapshot_dir, csv_dir, quarantine=True)
    return csv_table_inventory(spark, list_csv_units(spark, csv_dir))


def flatten_entities_capped(
    spark: SparkSession, archive_dir: str, file_cap: int = 2
) -> DataFrame:
    """Export up to ``file_cap`` files per entity and count the files read and rows written."""
    snapshot_dir = unpack_scratch_snapshot(spark, archive_dir, OTHER_ENTITIES)
    csv_dir = create_scratch_dir(spark, "csv")
    export_entities(spark, snapshot_dir, csv_dir, file_cap, quarantine=True)
    n_files = {
        e: len(list_snapshot_files(spark, snapshot_dir, e, file_cap))
        for e in OTHER_ENTITIES
    }
    file_counts_df = create_literal_df(
        spark,
        [
            (layout.name, n_files[entity])
            for entity in OTHER_ENTITIES
            for layout in entity.layouts
        ],
        "table_name string, n_files bigint",
    )
    inventory_df = csv_table_inventory(spark, list_csv_units(spark, csv_dir))
    return file_counts_df.join(
        inventory_df.selectExpr("table_name", "n_rows", "n_parents"), "table_name"
    )


def export_flat_csv_folder(
    spark: SparkSession, archive_dir: str, id_key: str = CANONICAL_ID_KEY
) -> DataFrame:
    """Export all entities to a flat CSV directory and return each file's header and totals."""
    snapshot_dir = unpack_scratch_snapshot(spark, archive_dir)
    csv_dir = create_scratch_dir(spark, "csv")
    export_flat_csv(spark, snapshot_dir, csv_dir, id_key, quarantine=True)
    inventory_df = csv_unit_inventory(spark, list_csv_units(spark, csv_dir))
    return inventory_df.withColumnRenamed("unit", "file_name").drop("n_parents")


def load_flat_export(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Export to a flat CSV directory, load it and return each file's status and row counts."""
    snapshot_dir = unpack_scratch_snapshot(spark, archive_dir)
    csv_dir = create_scratch_dir(spark, "csv")
    export_flat_csv(spark, snapshot_dir, csv_dir, quarantine=True)
    with scratch_warehouse(spark) as warehouse:
        return load_csv(spark, csv_dir, warehouse.namespace).drop("reason")


def flatten_snapshot_to_tables(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the typed tables directly from the snapshot, with no intermediate CSV.

    Returns row, parent id, null and character counts per table.
    """
    snapshot_dir = unpack_scratch_snapshot(spark, archive_dir)
    with scratch_warehouse(spark) as warehouse:
        build_directly(spark, snapshot_dir, warehouse.namespace, quarantine=True)
        return stage(_get_warehouse_inventory(warehouse).drop("n_columns"))


def apply_merged_ids(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the tables, apply id merges and deletions, and report removed and redirected rows."""
    snapshot_dir = unpack_scratch_snapshot(spark, archive_dir)
    with scratch_warehouse(spark) as warehouse:
        build_directly(spark, snapshot_dir, warehouse.namespace, quarantine=True)
        merged_ids_df = Archive(spark, archive_dir).merged_ids()
        return apply_merges(spark, warehouse.namespace, merged_ids_df).changes


def split_warehouse_by_country(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the tables, write one extract per country and return each extract's table totals."""
    snapshot_dir = unpack_scratch_snapshot(spark, archive_dir, EXTRACTED_ENTITIES)
    output_dir = create_scratch_dir(spark, "extracts")
    with scratch_warehouse(spark) as warehouse:
        build_directly(spark, snapshot_dir, warehouse.namespace, quarantine=True)
        write_country_extracts(spark, warehouse.namespace, output_dir)
    return extract_inventory(spark, output_dir)


def snapshot_to_warehouse(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Export and load the full snapshot, and count written, loaded and rejected rows per table."""
    snapshot_dir = unpack_scratch_snapshot(spark, archive_dir)
    csv_dir = create_scratch_dir(spark, "csv")
    with scratch_warehouse(spark) as warehouse:
        report_df = build_through_csv(spark, snapshot_dir, csv_dir, warehouse.namespace)
        load_totals_df = report_df.groupBy("table_name").agg(
            expr("sum(n_loaded + n_rejected) AS n_flattened"),
            expr(f"count_if(status = '{REJECTED}') AS n_units_rejected"),
            expr("sum(n_rejected) AS n_rejected"),
        )
        reconciliation_df = (
            _get_warehouse_inventory(warehouse)
            .join(load_totals_df, "table_name", "left")
            .fillna(0)
        )
        return stage(
            reconciliation_df.selectExpr(
                "table_name",
                "n_flattened",
                "n_rows AS n_loaded",
                "n_units_rejected",
                "n_rejected",
            )
        )


def load_csv_folder(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the CSV files and return each file's target table, status and loaded row count."""
    with scratch_warehouse(spark) as warehouse:
        report_df = load_csv(
            spark, unpack_scratch_csv(spark, archive_dir), warehouse.namespace
        )
    return report_df.selectExpr("file_name", "table_name", "status", "n_loaded")


def load_works_shards(
    spark: SparkSession, archive_dir: str, table: str = "works"
) -> DataFrame:
    """Load one table from all its CSV shards and return the stored rows."""
    with scratch_warehouse(spark) as warehouse:
        load_csv(
            spark,
            unpack_scratch_csv(spark, archive_dir),
            warehouse.namespace,
            tables=[table],
        )
        return stage(warehouse.table(table))


def create_and_fill_catalog(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Create and load the tables, and return each column's definition and non-null/null counts."""
    with scratch_warehouse(spark) as warehouse:
        warehouse.create_tables()
        load_csv(spark, unpack_scratch_csv(spark, archive_dir), warehouse.namespace)
        return stage(column_inventory(spark, warehouse.tables()))


def dump_restore_warehouse(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load and dump the tables, restore them to a new namespace and return the restored totals."""
    dump_dir = create_scratch_dir(spark, "dump")
    with scratch_warehouse(spark) as original:
        load_csv(spark, unpack_scratch_csv(spark, archive_dir), original.namespace)
        dump_warehouse(spark, original.namespace, dump_dir)
    with scratch_warehouse(spark) as restored:
        restore_warehouse(spark, dump_dir, restored.namespace)
        return stage(_get_warehouse_inventory(restored).drop("n_parents"))


def compare_warehouses(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the original and migrated CSV exports and return rows whose occurrence counts differ."""
    with scratch_warehouse(spark) as original, scratch_warehouse(spark) as migrated:
        namespace_by_export = {
            "csv_records": original.namespace,
            "migrated_records": migrated.namespace,
        }

        def load_export(table: str) -> None:
            load_csv(
                spark,
                unpack_scratch_csv(spark, archive_dir, table),
                namespace_by_export[table],
            )

        map_concurrently(spark, load_export, namespace_by_export)
        return stage(compare_namespaces(spark, original.namespace, migrated.namespace))


def enforce_warehouse_keys(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load both CSV exports into the same tables, repair them and report the removed rows."""
    csv_dirs = map_concurrently(
        spark,
        lambda table: unpack_scratch_csv(spark, archive_dir, table),
        _EXPORT_TABLES,
    )
    with scratch_warehouse(spark) as loaded, scratch_warehouse(spark) as repaired:
        for csv_dir in csv_dirs:
            load_csv(spark, csv_dir, loaded.namespace)
        return stage(repair_warehouse(spark, loaded.namespace, repaired.namespace))


def salvage_rejected_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the CSV files, salvage the rejected ones and return record counts with table totals.

    The archive stores record boundaries, so an unclosed quote does not affect subsequent records.
    """
    records_df = Archive(spark, archive_dir).csv_records()
    with scratch_warehouse(spark) as warehouse:
        report_df = load_csv(
            spark, unpack_scratch_csv(spark, archive_dir), warehouse.namespace
        )
        rejected_df = report_df.where(report_df.status == REJECTED).select(
            "file_name", "table_name"
        )
        data_rows_df = drop_header_rows(get_routed_records(records_df), records_df)
        salvage_records(data_rows_df, dict(rejected_df.collect()), warehouse.namespace)
        salvage_report_df = build_salvage_report(spark, warehouse.namespace)
        with_totals_df = salvage_report_df.join(
            _get_warehouse_inventory(warehouse), "table_name"
        )
        return stage(
            with_totals_df.select(
                *salvage_report_df.columns, "n_rows", "n_nulls", "text_chars"
            )
        )


def _back_up_exports(
    spark: SparkSession, archive_dir: str, backup_dir: str
) -> list[int]:
    """Load and back up each CSV export separately, and return the backup version numbers."""
    csv_dirs = map_concurrently(
        spark,
        lambda table: unpack_scratch_csv(spark, archive_dir, table),
        _EXPORT_TABLES,
    )

    def load_and_back_up(csv_dir: str) -> int:
        with scratch_warehouse(spark) as warehouse:
            load_csv(spark, csv_dir, warehouse.namespace)
            return back_up_warehouse(spark, warehouse.namespace, backup_dir)

    return list(map(load_and_back_up, csv_dirs))


def backup_warehouse_versions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Back up both CSV exports as two versions, restore each and return the restored totals."""
    backup_dir = create_scratch_dir(spark, "backup")

    def restore_and_count(version: int) -> DataFrame:
        with scratch_warehouse(spark) as restored:
            restore_version(spark, backup_dir, version, restored.namespace)
            columns = "table_name", "n_rows", "n_nulls", "text_chars"
            return stage(
                _get_warehouse_inventory(restored).select(
                    lit(version).alias("version"), *columns
                )
            )

    totals_df = union_all(
        map_concurrently(
            spark, restore_and_count, _back_up_exports(spark, archive_dir, backup_dir)
        )
    )
    return totals_df.join(
        list_versions(spark, backup_dir).drop("n_rows"), ["version", "table_name"]
    )


def backup_version_changes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Back up both CSV exports and report the rows added and removed in the second version."""
    backup_dir = create_scratch_dir(spark, "backup")
    return diff_versions(
        spark, backup_dir, *_back_up_exports(spark, archive_dir, backup_dir)
    )


def lookup_across_releases(
    spark: SparkSession, archive_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Append two releases, reindexing after each, and count matches per index and requested id.

    The second release consists of the folders dated on or after ``cutoff``.
    """
    archive = Archive(spark, archive_dir)
    layouts = {table: LAYOUTS[table] for table, _ in LOOKUP_COLUMNS}
    entity_dfs = {}
    for entity in {layout.entity for layout in layouts.values()}:
        keys = record_keys(
            [layout for layout in layouts.values() if layout.entity == entity]
        )
        entity_dfs[entity] = stage(archive.kept_records(ENTITIES[entity], keys))
    requests_df = stage(archive.lookup_keys().distinct())

    def append_release(predicate: str) -> None:
        table_dfs = {
            name: flatten_to_typed_rows(
                entity_dfs[layout.entity].where(predicate), layout
            )
            for name, layout in layouts.items()
        }
        map_concurrently(
            spark, lambda name: warehouse.append(name, table_dfs[name]), table_dfs
        )

    def query_index(table: str, column: str) -> DataFrame:
        matches_df = SecondaryIndex(warehouse, table, column).find(
            requests_df.toDF("request_id", column)
        )
        label_exprs = f"'{table}' AS table_name", f"'{column}' AS key_column"
        return matches_df.selectExpr(
            "request_id", f"{column} AS entity_id", *label_exprs
        )

    with scratch_warehouse(spark) as warehouse:
        warehouse.create_tables(layouts)
        for predicate in (
            earlier_release_predicate(cutoff),
            f"NOT {earlier_release_predicate(cutoff)}",
        ):
            append_release(predicate)
            refresh_indexes(spark, warehouse.namespace)
        hits_df = union_all(
            map_concurrently(
                spark, lambda table_column: query_index(*table_column), LOOKUP_COLUMNS
            )
        )
        return stage(hits_df.groupBy(*hits_df.columns).agg(expr("count(*) AS n_rows")))


def nest_works_from_tables(
    spark: SparkSession, archive_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Store the latest version of each work in bucketed tables and rebuild the nested documents.

    Works from folders dated on or after ``cutoff`` are appended to those from earlier folders.
    Returns an inventory of the documents, read back from the output.
    """
    archive = Archive(spark, archive_dir)
    snapshot_dir = create_scratch_dir(spark, "snapshot")
    keys = record_keys(WORKS.layouts)
    size_bytes = archive.size(WORKS)
    records_df = archive.records(WORKS, [*keys, "updated_date"])
    n_buckets = max(
        spark.sparkContext.defaultParallelism, size_bytes // _ARCHIVE_BYTES_PER_BUCKET
    )
    with scratch_warehouse(spark) as warehouse:
        warehouse.create_tables(WORKS_TABLES, n_buckets=n_buckets)
        with (
            computed_once(records_df, size_bytes) as parsed_df,
            computed_once(
                get_latest_stored_records(parsed_df, "folder_date", *keys[1:]),
                size_bytes,
            ) as latest_df,
        ):
            append_works(warehouse, latest_df.where(earlier_release_predicate(cutoff)))
            append_works(
                warehouse, latest_df.where(f"NOT {earlier_release_predicate(cutoff)}")
            )
        nest_works(spark, warehouse.namespace, snapshot_dir)
    return document_inventory(spark, snapshot_dir)


def deliver_to_database(
    spark: SparkSession,
    archive_dir: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the CSV files into an empty database and return the table totals read back from it.

    If ``url`` is given, the tables persist in that database. Otherwise a temporary
    `embedded_database` is used.
    """
    with nullcontext(url) if url else embedded_database(spark) as target_url:
        deliver_csv(
            spark, unpack_scratch_csv(spark, archive_dir), target_url, properties
        )
        inventory_df = table_inventory(
            spark, Database(spark, target_url, properties).tables()
        )
        return stage(
            inventory_df.selectExpr("table_name", "n_rows", "n_nulls", "text_chars")
        )
