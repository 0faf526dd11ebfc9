"""Flatten nested records into table rows.

`record_rows_sql` expresses a table's rows as an array within their record. Exploding that array
produces the table; taking its size or inspecting its elements lets audits cover many tables in one
scan. Nothing here shuffles, and sibling arrays are never cross-joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bibliolake.functions.conversion import convert
from bibliolake.functions.json_text import ascii_json_text, json_text
from bibliolake.functions.text import (
    ids_or_null,
    non_blank,
    coalesce_empty_array,
    struct_of,
)
from bibliolake.model.layouts import SELF_PATH, Field, Grain, Kind, TableLayout

_JSON_SERIALISERS = {Kind.JSON: json_text, Kind.ASCII_JSON: ascii_json_text}


def _field_value_sql(layout: TableLayout, field: Field) -> str:
    if field.name == layout.parent_column:
        return "id"
    if layout.grain is Grain.RECORD:
        return field.path
    return "item" if field.path == SELF_PATH else f"item.{field.path}"


def _cell_text_sql(layout: TableLayout, field: Field) -> str:
    if field.name == layout.fan_out:
        return "fanned"
    return _JSON_SERIALISERS.get(field.kind, non_blank)(_field_value_sql(layout, field))


def record_items_sql(layout: TableLayout) -> str:
    """Return SQL for the array of a record's objects or ids that produce child table rows."""
    if layout.grain is Grain.OBJECT:
        items = f"array({layout.source})"
        predicate = "size(item) > 0"
    else:
        items = coalesce_empty_array(layout.source)
        predicate = "item IS NOT NULL"
    if layout.having:
        predicate = f"{_field_value_sql(layout, layout.field(layout.having))} != ''"
    return f"filter({items}, item -> {predicate})"


def record_rows_sql(layout: TableLayout, columns: Sequence[str] | None = None) -> str:
    """Return SQL for a record's table rows as an array of string structs, with blanks as null."""
    row = struct_of(
        {
            name: _cell_text_sql(layout, layout.field(name))
            for name in columns or layout.header
        }
    )
    if layout.grain is Grain.RECORD:
        return f"array({row})"
    items = record_items_sql(layout)
    if not layout.fan_out:
        return f"transform({items}, item -> {row})"
    ids = ids_or_null(_field_value_sql(layout, layout.field(layout.fan_out)))
    return f"flatten(transform({items}, item -> transform({ids}, fanned -> {row})))"


def row_count_in_record(layout: TableLayout) -> str:
    """Return SQL for the number of rows that a record produces in a table."""
    return f"size({record_rows_sql(layout, [layout.parent_column])})"


def flatten_to_text_rows(
    records: DataFrame, layout: TableLayout, *extra_columns: str
) -> DataFrame:
    """Flatten records into raw string columns, as stored in CSV, preceded by ``extra_columns``."""
    return records.selectExpr(*extra_columns, f"inline({record_rows_sql(layout)})")


def cast_to_layout(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Cast string columns to the table's types. Columns outside the layout are placed first."""
    return df.selectExpr(
        *(name for name in df.columns if name not in layout.header),
        *(
            f"{convert(field.name, field.kind)} AS {field.name}"
            for field in layout.fields
        ),
        *(
            f"CAST(NULL AS {field.kind.spark_type}) AS {field.name}"
            for field in layout.unfilled
        ),
    )


def flatten_to_typed_rows(
    records: DataFrame, layout: TableLayout, *extra_columns: str
) -> DataFrame:
    """Flatten records into typed table rows; values that cannot be cast become null."""
    return cast_to_layout(flatten_to_text_rows(records, layout, *extra_columns), layout)
