"""Control totals of a job's output, for reconciling one copy of the tables with another."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bibliolake.functions.text import non_blank, quoted_list
from bibliolake.model.entities import CANONICAL_ID_KEY, WORKS
from bibliolake.model.layouts import LAYOUTS, Kind, TableLayout
from bibliolake.operators.csv_checks import per_table_sql, with_csv_fields
from bibliolake.runtime.frames import create_literal_df, union_all
from bibliolake.sinks.warehouse import is_required
from bibliolake.sources.csv_folder import CsvLoadUnit, read_csv_records

_MEASURES = ("n_nulls", "text_chars", "n_canonical")


def _get_text_column_indices(layout: TableLayout) -> list[int]:
    return [
        index for index, field in enumerate(layout.fields) if field.kind is Kind.TEXT
    ]


def _build_total_aggregates(metric_columns: Iterable[str]) -> list[Column]:
    return [
        expr("count(*) AS n_rows"),
        expr("count(DISTINCT parent) AS n_parents"),
        *(F.sum(name).alias(name) for name in metric_columns),
    ]


def _aggregate_totals(
    metrics_df: DataFrame, groups_df: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate per-row metrics for each row of ``groups_df``, filling empty groups with zeros."""
    totals = metrics_df.groupBy(*keys).agg(
        *_build_total_aggregates(m for m in _MEASURES if m in metrics_df.columns)
    )
    return groups_df.join(totals, list(keys), "left").fillna(
        0, totals.columns[len(keys) :]
    )


def _compute_row_metrics(
    tables: Mapping[str, DataFrame], *passthrough_columns: str
) -> DataFrame:
    def select_metrics(name: str) -> DataFrame:
        layout = LAYOUTS[name]
        null_flags = (f"int({field.name} IS NULL)" for field in layout.columns)
        lengths = (
            f"coalesce(length({layout.header[i]}), 0L)"
            for i in _get_text_column_indices(layout)
        )
        return tables[name].selectExpr(
            *passthrough_columns,
            f"'{name}' AS table_name",
            f"{layout.parent_column} AS parent",
            f"{' + '.join(null_flags)} AS n_nulls",
            f"{' + '.join(lengths)} AS text_chars",
        )

    return union_all(map(select_metrics, tables))


def table_inventory(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the columns, rows, distinct parent ids, nulls and text characters per typed table.

    Totals that the caller does not select are not computed.
    """
    column_counts = [(name, len(df.columns)) for name, df in tables.items()]
    tables_df = create_literal_df(
        spark, column_counts, "table_name string, n_columns int"
    )
    return _aggregate_totals(_compute_row_metrics(tables), tables_df, "table_name")


def part_inventory(tables: Mapping[str, DataFrame], partitions: DataFrame) -> DataFrame:
    """Compute the `table_inventory` totals for each of the tables' ``partitions``."""
    groups_df = partitions.selectExpr(
        "*", f"explode(array({quoted_list(tables)})) AS table_name"
    )
    return _aggregate_totals(
        _compute_row_metrics(tables, *partitions.columns), groups_df, *groups_df.columns
    )


def column_inventory(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each stored column's ordinal, type, required flag, and non-null and null counts."""
    columns_df = create_literal_df(
        spark,
        [
            (
                name,
                column.name,
                ordinal,
                column.dataType.simpleString(),
                is_required(column),
            )
            for name, df in tables.items()
            for ordinal, column in enumerate(df.schema, start=1)
        ],
        "table_name string, column_name string, ordinal int, data_type string, is_required boolean",
    )

    def compute_null_bitmasks(name: str) -> DataFrame:
        bits = (
            f"if(`{c}` IS NULL, {1 << i}L, 0L)"
            for i, c in enumerate(tables[name].columns)
        )
        return tables[name].selectExpr(
            f"'{name}' AS table_name", f"{' + '.join(bits)} AS nulls"
        )

    bitmask_counts = (
        union_all(map(compute_null_bitmasks, tables))
        .groupBy("table_name", "nulls")
        .count()
    )
    is_null = "bit_get(nulls, ordinal - 1)"
    return (
        columns_df.join(bitmask_counts, "table_name", "left")
        .groupBy(*columns_df.columns)
        .agg(
            expr(f"sum(if({is_null} = 0, count, 0)) AS n_values"),
            expr(f"sum(if({is_null} = 1, count, 0)) AS n_nulls"),
        )
    )


def _compute_csv_record_metrics(records: DataFrame) -> DataFrame:
    """Compute metrics per CSV record. A file's first record is its ``header``, not a data row."""
    text_bitmask = per_table_sql(
        lambda layout: f"{sum(1 << index for index in _get_text_column_indices(layout))}L"
    )
    has_canonical_id = per_table_sql(lambda layout: CANONICAL_ID_KEY in layout.header)
    text_indices = sorted(
        {
            index
            for layout in LAYOUTS.values()
            for index in _get_text_column_indices(layout)
        }
    )
    lengths = (
        f"if(bit_get(text_bits, {index}) = 1, coalesce(length(get(fields, {index})), 0), 0L)"
        for index in text_indices
    )
    return with_csv_fields(
        records.selectExpr("*", f"{text_bitmask} AS text_bits")
    ).selectExpr(
        "unit_no",
        "table_name",
        "record_no > 1 AS is_row",
        "if(record_no = 1, csv_text, NULL) AS header",
        f"{non_blank('fields[0]')} AS parent",
        "size(fields) - size(array_remove(fields, '')) AS n_nulls",
        f"{' + '.join(lengths)} AS text_chars",
        f"if({has_canonical_id} AND get(fields, 1) != '', 1, 0) AS n_canonical",
    )


def csv_table_inventory(spark: SparkSession, units: Sequence[CsvLoadUnit]) -> DataFrame:
    """Count the rows, distinct parent ids, empty fields and text characters per CSV table."""
    table_names = sorted({(unit.table,) for unit in units if unit.table})
    tables_df = create_literal_df(spark, table_names, "table_name string")
    metrics_df = _compute_csv_record_metrics(read_csv_records(spark, units)).where(
        "is_row"
    )
    totals = _aggregate_totals(metrics_df, tables_df, "table_name")
    return totals.withColumnRenamed("n_nulls", "n_empty").drop("n_canonical")


def csv_unit_inventory(spark: SparkSession, units: Sequence[CsvLoadUnit]) -> DataFrame:
    """Compute the `csv_table_inventory` totals for each file or shard, identified by ``unit``.

    ``header`` is the header as read from the unit's files, and ``n_canonical`` counts the rows with
    a canonical catalogue id. Headers and totals are computed in a single pass over the files.
    """
    unit_rows = [
        (unit_no, unit.name, unit.table)
        for unit_no, unit in enumerate(units)
        if unit.table
    ]
    units_df = create_literal_df(
        spark, unit_rows, "unit_no int, unit string, table_name string"
    )
    # Grouping by the header keeps all aggregates numeric, which avoids a sort-based aggregation.
    subtotals = (
        _compute_csv_record_metrics(read_csv_records(spark, units))
        .groupBy("unit_no", "is_row", "header")
        .agg(*_build_total_aggregates(_MEASURES))
    )
    count_columns = ["n_rows", "n_parents", *_MEASURES]
    totals = subtotals.groupBy("unit_no").agg(
        expr("min(header) AS header"),
        *(
            expr(f"sum({name}) FILTER (WHERE is_row) AS {name}")
            for name in count_columns
        ),
    )
    inventory_df = units_df.join(totals, "unit_no", "left").fillna(0, count_columns)
    return inventory_df.withColumnRenamed("n_nulls", "n_empty").drop("unit_no")


def with_child_counts(works: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add the authorship, reference and total child-table row counts for each ``work_id``."""
    child_rows = union_all(
        tables[layout.name].selectExpr("work_id", f"'{layout.name}' AS table_name")
        for layout in WORKS.layouts[1:]
    )
    counts = child_rows.groupBy("work_id").agg(
        expr("count_if(table_name = 'works_authorships') AS n_authorships"),
        expr("count_if(table_name = 'works_referenced_works') AS n_references"),
        expr("count(*) AS n_child_rows"),
    )
    return works.join(counts, "work_id", "left").fillna(0, counts.columns[1:])
