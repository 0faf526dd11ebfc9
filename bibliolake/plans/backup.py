"""Dump a namespace to a self-contained directory, and restore it from there.

A dump consists of one Parquet directory per table and a manifest with their schemas and row counts.
The manifest is written last, so an interrupted dump cannot be restored by mistake. It also holds
the journals of resumable loads and salvages, so that they can be resumed in the restored
namespace.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from bibliolake.runtime.parallel import map_concurrently
from bibliolake.runtime.scratch import read_parquet
from bibliolake.runtime.storage import Storage
from bibliolake.sinks.warehouse import BATCH_COLUMN, Warehouse


def dump_warehouse(spark: SparkSession, namespace: str, dump_dir: str) -> None:
    """Dump all tables of the namespace, including empty ones. Fail if a dump already exists."""
    storage = Storage(spark, dump_dir)
    if storage.exists(_manifest(dump_dir)):
        raise FileExistsError(f"{dump_dir} already holds a dump")
    tables, settings = get_committed_state(Warehouse(spark, namespace))

    def dump_table(name: str) -> dict:
        df, observation = _observe_row_count(tables[name])
        df.write.mode("overwrite").parquet(
            f"{dump_dir}/tables/{name}", compression="zstd"
        )
        return {
            "name": name,
            "schema": df.schema.jsonValue(),
            "n_rows": observation.get["n_rows"],
        }

    manifest = {"tables": map_concurrently(spark, dump_table, tables), **settings}
    storage.write_text(_manifest(dump_dir), json.dumps(manifest, indent=1))


def restore_warehouse(spark: SparkSession, dump_dir: str, namespace: str) -> None:
    """Restore a dump's tables into a new or empty namespace. Fail on a row count mismatch."""
    manifest = json.loads(Storage(spark, dump_dir).read_text(_manifest(dump_dir)))

    def restore_table(table: dict) -> None:
        name = table["name"]
        schema = StructType.fromJson(table["schema"])
        df = read_parquet(spark, schema, f"{dump_dir}/tables/{name}")
        n_rows = warehouse.create_as(name, df, expr("count(*) AS n_rows"))["n_rows"]
        if n_rows != table["n_rows"]:
            raise OSError(
                f"damaged dump: {name} has {n_rows} rows instead of {table['n_rows']}"
            )

    with restoring(spark, namespace, manifest) as warehouse:
        map_concurrently(spark, restore_table, manifest["tables"])


def get_committed_state(warehouse: Warehouse) -> tuple[dict[str, DataFrame], dict]:
    """Return all tables, excluding uncommitted batches, and the settings that `restoring` needs."""
    warehouse.finish_salvage()
    if not (tables := warehouse.tables()):
        raise ValueError(f"{warehouse.namespace} has no tables to copy")
    batches = warehouse.journal.entries() if warehouse.is_batched else None
    for name, table in tables.items():
        if batches is not None and BATCH_COLUMN in table.columns:
            tables[name] = table.where(f"{BATCH_COLUMN} < {len(batches)}")
    salvages = warehouse.salvages.journal.entries()
    return tables, {
        "batches": batches,
        "salvages": salvages,
        "n_buckets": warehouse.n_buckets,
    }


@contextmanager
def restoring(
    spark: SparkSession, namespace: str, settings: Mapping
) -> Iterator[Warehouse]:
    """Yield an empty warehouse to restore into, batched and bucketed like the original."""
    warehouse = Warehouse(spark, namespace).create_namespace()
    if warehouse.table_names():
        raise ValueError(f"cannot restore into {namespace}: it already holds tables")
    yield warehouse.create_tables(
        [], settings["batches"] is not None, settings.get("n_buckets")
    )
    for number, entry in enumerate(settings["batches"] or []):
        warehouse.journal.record(number, entry)
    for number, entry in enumerate(settings.get("salvages", [])):
        warehouse.salvages.journal.record(number, entry)


def _manifest(dump_dir: str) -> str:
    return f"{dump_dir}/manifest.json"


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, expr("count(*) AS n_rows")), observation
