"""Validate CSV records against their table layouts.

Rules are looked up by each record's ``table_name``, so one scan validates the files of all tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from bibliolake.functions.conversion import cell_error_code, is_convertible
from bibliolake.functions.csv_text import split_fields
from bibliolake.functions.text import non_blank, quoted, struct_of
from bibliolake.model.layouts import LAYOUTS, Kind, TableLayout

_CHECKS_TYPE = (
    "array<struct<place: int, name: string, kind: string, required: boolean>>"
)


def per_table_sql(value_fn: Callable[[TableLayout], object]) -> str:
    """Build a SQL map lookup that returns ``value_fn(layout)`` for each row's ``table_name``."""
    entries = (
        f"{quoted(name)}, {value_fn(layout)}" for name, layout in LAYOUTS.items()
    )
    return f"map({', '.join(entries)})[table_name]"


def _field_checks_sql(layout: TableLayout) -> str:
    checks = (
        f"struct({position}, {quoted(field.name)}, {quoted(field.kind.value)}, {field.required})"
        for position, field in enumerate(layout.fields)
        if field.required or field.kind is not Kind.TEXT
    )
    return f"CAST(array({', '.join(checks)}) AS {_CHECKS_TYPE})"


def _violation_sql(
    problem: str, column_name: str = "NULL", field_text: str = "NULL"
) -> str:
    struct_fields = {
        "column_name": column_name,
        "problem": problem,
        "field_text": field_text,
    }
    return struct_of(
        {name: f"CAST({sql} AS STRING)" for name, sql in struct_fields.items()}
    )


def record_violations_sql(allow_nul: bool = True) -> str:
    """Build SQL for the array of violations in a `with_csv_fields` row; empty for a valid record.

    A record with a ``shape`` or ``encoding`` error gets only that violation. Any other record gets
    one per field that is ``missing`` or a ``bad_value``. The text must be valid UTF-8 and, unless
    ``allow_nul`` is set, contain no NUL characters.
    """
    has_bad_encoding = "NOT is_valid_utf8(csv_text)"
    if not allow_nul:
        has_bad_encoding += " OR contains(csv_text, chr(0))"
    field_text = non_blank("fields[rule.place]")
    type_checks = " ".join(
        f"WHEN {quoted(kind.value)} THEN {is_convertible(field_text, kind)}"
        for kind in Kind
    )
    error_code = cell_error_code(
        field_text, "rule.required", f"(CASE rule.kind {type_checks} END)"
    )
    field_results = f"transform({per_table_sql(_field_checks_sql)}, rule -> {_violation_sql(error_code, 'rule.name', field_text)})"
    return f"""
        CASE WHEN {has_bad_encoding} THEN array({_violation_sql(quoted("encoding"))})
             WHEN size(fields) = {per_table_sql(lambda layout: len(layout.fields))}
             THEN filter({field_results}, found -> found.problem IS NOT NULL)
             ELSE array({_violation_sql(quoted("shape"))}) END"""


def with_csv_fields(records_df: DataFrame) -> DataFrame:
    """Add a ``fields`` array column by splitting ``csv_text``."""
    return records_df.selectExpr("*", f"{split_fields('csv_text')} AS fields")


def drop_header_records(records_df: DataFrame) -> DataFrame:
    """Drop the first record of each file, regardless of its content."""
    return records_df.where("record_no > 1")


def map_fields_to_columns(records_df: DataFrame, layout: TableLayout) -> DataFrame:
    """Map ``fields`` to the table's columns by position, converting empty fields to null."""
    return records_df.selectExpr(
        *(
            f"{non_blank(f'fields[{position}]')} AS {name}"
            for position, name in enumerate(layout.header)
        )
    )
