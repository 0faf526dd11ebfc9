"""Export the works tables back to snapshot format, with one nested JSON document per work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bibliolake.model.entities import WORKS
from bibliolake.model.layouts import TableLayout
from bibliolake.operators.nest import build_nested_works
from bibliolake.operators.records import parse_records
from bibliolake.operators.unnest import (
    row_count_in_record,
    record_rows_sql,
    flatten_to_typed_rows,
)
from bibliolake.runtime.parallel import map_concurrently
from bibliolake.sinks.text_files import FAST_GZIP_OPTIONS
from bibliolake.sinks.warehouse import Warehouse
from bibliolake.sources.snapshot import list_snapshot_files, read_snapshot

WORKS_TABLES = [layout.name for layout in WORKS.layouts]


def append_works(warehouse: Warehouse, records: DataFrame) -> None:
    """Append stored or cached works ``records`` to the twelve tables; existing files are untouched."""

    def append_to_table(layout: TableLayout) -> None:
        warehouse.append(layout.name, flatten_to_typed_rows(records, layout))

    map_concurrently(warehouse.spark, append_to_table, WORKS.layouts)


def nest_works(
    spark: SparkSession, namespace: str, snapshot_dir: str, folder_name: str = "nested"
) -> None:
    """Write the namespace's works as gzip JSON Lines to a new ``data/works/<folder_name>``.

    Flattening that snapshot reproduces every work's stored rows, including duplicates; see
    `build_nested_works`. If the tables are bucketed, each bucket becomes one file without a shuffle.
    """
    warehouse = Warehouse(spark, namespace)
    records = build_nested_works({name: warehouse.table(name) for name in WORKS_TABLES})
    # Keep null fields: an all-null object would otherwise be empty and produce no row when flattened.
    documents = records.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    )
    output_dir = f"{snapshot_dir}/data/{WORKS.name}/{folder_name}"
    documents.write.options(**FAST_GZIP_OPTIONS).text(
        output_dir, compression="gzip", lineSep="\n"
    )


def document_inventory(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each work in a snapshot with its ``document``, flattened row counts and text length."""

    def text_length_sql(layout: TableLayout) -> str:
        lengths = " + ".join(
            f"coalesce(length(cells.{name}), 0)" for name in layout.text_columns
        )
        rows = record_rows_sql(layout, layout.text_columns)
        return f"aggregate({rows}, 0L, (total, cells) -> total + {lengths})"

    lines = read_snapshot(spark, list_snapshot_files(spark, snapshot_dir, WORKS))
    return parse_records(
        lines.selectExpr("line", "line AS document"), WORKS
    ).selectExpr(
        "id AS work_id",
        "document",
        "bigint(size(coalesce(authorships, array()))) AS n_authorships",
        f"bigint({' + '.join(map(row_count_in_record, WORKS.layouts[1:]))}) AS n_child_rows",
        f"{' + '.join(map(text_length_sql, WORKS.layouts))} AS text_chars",
    )
