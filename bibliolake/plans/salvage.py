"""Recover valid rows from CSV files that were rejected during a load.

Each record is validated independently. A record with no violations is ``intact``. A record whose
only violations are integers exported as decimals, like ``2020.0``, is repaired and counted as
``mended``. Both are appended to their table. All other records are ``quarantined`` unchanged, with
their source location and first remaining violation.

Salvaged files are tracked by name in the namespace, and rows are committed through `StagedCommits`.
Salvaging is therefore idempotent: it can be interrupted or rerun without duplicating rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from bibliolake.functions.csv_text import strip_carriage_return
from bibliolake.model.layouts import LAYOUTS, Kind, TableLayout
from bibliolake.operators.csv_checks import (
    map_fields_to_columns,
    drop_header_records,
    per_table_sql,
    record_violations_sql,
    with_csv_fields,
)
from bibliolake.operators.unnest import cast_to_layout
from bibliolake.plans.screening import REJECTED, screen
from bibliolake.runtime.frames import create_literal_df, estimate_input_bytes
from bibliolake.runtime.parallel import map_concurrently
from bibliolake.runtime.scratch import computed_once, read_parquet, store
from bibliolake.runtime.storage import Storage
from bibliolake.runtime.waves import split_into_waves
from bibliolake.sinks.warehouse import Warehouse
from bibliolake.sources.csv_folder import (
    inspect_csv_units,
    list_csv_units,
    read_csv_records,
)

_SALVAGE_OUTCOMES = ("intact", "mended", "quarantined")
_QUARANTINE_DIR = "_quarantine/csv"
_QUARANTINE_SCHEMA = (
    "file_name string, record_no bigint, record string, column_name string, problem string,"
    " field_text string"
)


def salvage_csv(
    spark: SparkSession, csv_dir: str, namespace: str, *, wave_bytes: int | None = None
) -> DataFrame:
    """Salvage the files in ``csv_dir`` that `load_csv` rejected and return `build_salvage_report`.

    A line with an unmatched quote is quarantined on its own, unless a later line closes the quote
    at a valid field boundary. No rows are recovered from corrupt gzip files.
    """
    salvaged_files = _get_salvaged_files(Warehouse(spark, namespace))
    units = [
        unit
        for unit in list_csv_units(spark, csv_dir)
        if unit.name not in salvaged_files
    ]
    for wave in split_into_waves(spark, units, wave_bytes):
        with screen(spark, wave) as screening:
            unit_outcomes = zip(wave, screening.outcomes)
            rejected_units = [
                unit for unit, outcome in unit_outcomes if outcome.status == REJECTED
            ]
        records_df = read_csv_records(
            spark, inspect_csv_units(spark, rejected_units), despite_stray_quotes=True
        )
        file_names = lit([unit.name for unit in rejected_units]).cast("array<string>")
        records_df = drop_header_records(records_df).withColumn(
            "file_name", file_names[col("unit_no")]
        )
        salvage_records(
            records_df, {unit.name: unit.table for unit in rejected_units}, namespace
        )
    return build_salvage_report(spark, namespace)


def salvage_records(
    records_df: DataFrame, rejected_files: Mapping[str, str], namespace: str
) -> None:
    """Salvage rejected files that have already been split into records.

    ``records_df`` must have ``file_name``, ``table_name``, ``record_no`` and ``csv_text`` columns
    and no header rows. ``rejected_files`` maps each file name to its target table.
    """
    spark = records_df.sparkSession
    warehouse = Warehouse(spark, namespace)
    if warehouse.is_batched:
        raise ValueError(
            f"{namespace} is loaded in batches; repair its files and retry them"
        )
    staged_commits = warehouse.salvages
    salvaged_files = _get_salvaged_files(warehouse)
    pending_files = {
        name: table
        for name, table in rejected_files.items()
        if name not in salvaged_files
    }
    if not pending_files:
        return
    staging_dir = staged_commits.next_folder()
    pending_df = records_df.where(col("file_name").isin(list(pending_files)))
    with computed_once(
        _repair_and_classify(pending_df), estimate_input_bytes(records_df), "table_name"
    ) as classified_df:
        count_rows = classified_df.groupBy("file_name", "fate").count().collect()
        counts = {(name, outcome): count for name, outcome, count in count_rows}
        tables = sorted(
            {
                pending_files[name]
                for name, outcome in counts
                if outcome != "quarantined"
            }
        )
        warehouse.create_tables(tables)

        def write_valid_rows(table: str) -> None:
            valid_df = classified_df.where(
                f"table_name = '{table}' AND violation IS NULL"
            )
            typed_df = cast_to_layout(
                map_fields_to_columns(valid_df, LAYOUTS[table]), LAYOUTS[table]
            )
            warehouse.write_files(table, typed_df, f"{staging_dir}/{table}")

        map_concurrently(spark, write_valid_rows, tables)
        invalid_df = classified_df.where("violation IS NOT NULL")
        quarantine_df = invalid_df.select(
            "file_name", "record_no", "record", "violation.*"
        )
        store(quarantine_df, f"{staging_dir}/{_QUARANTINE_DIR}")
    file_stats = {
        name: [
            table,
            *(counts.get((name, outcome), 0) for outcome in _SALVAGE_OUTCOMES),
        ]
        for name, table in pending_files.items()
    }
    staged_commits.commit({"files": file_stats}, [*tables, _QUARANTINE_DIR])
    map_concurrently(spark, warehouse.refresh, tables)


def build_salvage_report(spark: SparkSession, namespace: str) -> DataFrame:
    """Return each salvaged ``file_name`` with its target table and record counts by outcome."""
    file_stats = _get_salvaged_files(Warehouse(spark, namespace))
    schema = f"file_name string, table_name string, {', '.join(f'n_{outcome} bigint' for outcome in _SALVAGE_OUTCOMES)}"
    return create_literal_df(
        spark, ((name, *stats) for name, stats in file_stats.items()), schema
    )


def read_quarantined_records(spark: SparkSession, namespace: str) -> DataFrame:
    """Return each ``record`` that could not be salvaged, with its source location and violation."""
    quarantine_dir = f"{Warehouse(spark, namespace).location}/{_QUARANTINE_DIR}"
    if not Storage(spark, quarantine_dir).exists(quarantine_dir):
        return create_literal_df(spark, [], _QUARANTINE_SCHEMA)
    # Deduplicate, because a file is salvaged again after its table has been replaced.
    return read_parquet(spark, _QUARANTINE_SCHEMA, quarantine_dir).distinct()


def _get_salvaged_files(warehouse: Warehouse) -> dict[str, list]:
    """Complete any interrupted salvage and return the files whose rows are in the tables."""
    warehouse.finish_salvage()
    file_stats = {}
    for entry in warehouse.salvages.journal.entries():
        replaced_tables = entry.get("replaced_tables", [])
        file_stats = {
            name: stats
            for name, stats in file_stats.items()
            if stats[0] not in replaced_tables
        }
        file_stats |= entry.get("files", {})
    return file_stats


def _integer_flags_sql(layout: TableLayout) -> str:
    integer_flags = (
        str(field.kind in (Kind.INT, Kind.BIGINT)) for field in layout.fields
    )
    return f"array({', '.join(integer_flags)})"


def _repair_and_classify(records_df: DataFrame) -> DataFrame:
    """Add each record's repaired ``fields``, first remaining ``violation`` and outcome (``fate``)."""
    strip_zero_fraction_sql = r"regexp_replace(field, r'\A( *[+-]?\d+)\.0+ *\z', '$1')"
    is_integer_sql = f"get({per_table_sql(_integer_flags_sql)}, place)"
    repaired_fields_sql = f"transform(fields, (field, place) -> if({is_integer_sql}, {strip_zero_fraction_sql}, field))"
    csv_text_df = records_df.selectExpr(
        "file_name",
        "table_name",
        "record_no",
        "csv_text AS record",
        f"{strip_carriage_return('csv_text')} AS csv_text",
    )
    return (
        with_csv_fields(csv_text_df)
        .withColumns({"given": col("fields"), "fields": expr(repaired_fields_sql)})
        .withColumn("violation", expr(f"get({record_violations_sql()}, 0)"))
        .selectExpr(
            "* EXCEPT (record, csv_text, given)",
            "if(violation IS NULL, NULL, record) AS record",
            """CASE WHEN violation IS NOT NULL THEN 'quarantined'
                    WHEN given = fields THEN 'intact' ELSE 'mended' END AS fate""",
        )
    )
