"""Build a warehouse from a snapshot in one call, either through CSV or directly."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliolake.model.entities import ENTITIES, CANONICAL_ID_KEY, Entity
from bibliolake.model.layouts import LAYOUTS
from bibliolake.operators.unnest import flatten_to_typed_rows
from bibliolake.plans.export import export_entities, export_works
from bibliolake.plans.intake import IngestedRecords
from bibliolake.plans.load import load_csv
from bibliolake.plans.resumable import WaveCheckpoint, TableWriters
from bibliolake.quality.records import count_value_problems
from bibliolake.runtime.parallel import map_concurrently, run_concurrently
from bibliolake.runtime.scratch import read_parquet, store
from bibliolake.sinks.warehouse import Warehouse
from bibliolake.sources.snapshot import list_snapshot_files

_PROBLEMS_SCHEMA = (
    "table_name string, column_name string, problem string, n_rows bigint, n_files bigint,"
    " first_file string"
)


def build_through_csv(
    spark: SparkSession,
    snapshot_dir: str,
    csv_dir: str,
    namespace: str,
    *,
    resume: bool = False,
    id_key: str = CANONICAL_ID_KEY,
) -> DataFrame:
    """Export the snapshot as CSV, then load that CSV to overwrite the namespace's tables.

    Malformed lines are quarantined in the CSV directory. An invalid value rejects one input file's
    rows in a works table, or the entire table for any other entity. Returns the load report.
    """
    options = {"quarantine": True, "resume": resume, "id_key": id_key}
    run_concurrently(
        spark,
        partial(export_works, spark, snapshot_dir, csv_dir, **options),
        partial(export_entities, spark, snapshot_dir, csv_dir, **options),
    )
    return load_csv(spark, csv_dir, namespace, replace=True)


def build_directly(
    spark: SparkSession,
    snapshot_dir: str,
    namespace: str,
    *,
    quarantine: bool = False,
    resume: bool = False,
    wave_bytes: int | None = None,
    id_key: str = CANONICAL_ID_KEY,
) -> DataFrame:
    """Overwrite the namespace's tables with the snapshot's rows, without intermediate CSV.

    Rows are never dropped for invalid or missing values: those values become null, and the returned
    report counts them per column. The report and the malformed lines are stored alongside the
    tables, in ``_value_problems`` and ``_quarantine``. A malformed line fails the job unless
    ``quarantine`` is set. Files are processed in waves of ``wave_bytes``; with ``resume``, waves
    completed by an interrupted build are skipped.
    """
    warehouse = Warehouse(spark, namespace).create_tables()
    location = warehouse.location
    if not resume:
        warehouse.forget_salvages(LAYOUTS)

    def create_writers(entity: Entity, ingested: IngestedRecords) -> TableWriters:
        tables = {
            layout.name: flatten_to_typed_rows(ingested.records, layout)
            for layout in entity.layouts
        }
        problems = count_value_problems(ingested.records, entity)
        return {
            f"_value_problems/{entity.name}": partial(store, problems),
            f"_quarantine/{entity.name}": partial(store, ingested.malformed),
            **{
                name: partial(warehouse.write_files, name, df)
                for name, df in tables.items()
            },
        }

    def build_entity(entity: Entity) -> None:
        WaveCheckpoint(spark, entity.with_id_key(id_key), location).fill(
            list_snapshot_files(spark, snapshot_dir, entity),
            partial(create_writers, entity),
            quarantine=quarantine,
            resume=resume,
            wave_bytes=wave_bytes,
        )
        map_concurrently(
            spark, warehouse.refresh, (layout.name for layout in entity.layouts)
        )

    map_concurrently(spark, build_entity, ENTITIES.values())
    report_paths = (f"{location}/_value_problems/{name}" for name in ENTITIES)
    return (
        read_parquet(spark, _PROBLEMS_SCHEMA, *report_paths)
        .groupBy("table_name", "column_name", "problem")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_files) AS n_files"),
            expr("min(first_file) AS first_file"),
        )
    )
