"""Record-level data quality checks for invalid values and unknown fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliolake.functions.conversion import cell_error_code, is_convertible
from bibliolake.functions.text import quoted, quoted_list, struct_of
from bibliolake.model.entities import ENTITIES, OTHER_ENTITIES, Entity, record_keys
from bibliolake.model.layouts import Field, Kind, TableLayout
from bibliolake.operators.unnest import record_items_sql, record_rows_sql
from bibliolake.runtime.frames import union_all
from bibliolake.sources.archive import Archive


class UnknownFieldError(ValueError):
    """Raised when a record has a field with no matching column in its table."""


def _get_fields_to_validate(layout: TableLayout) -> list[Field]:
    """Return the fields that need validation.

    Optional text and JSON fields are skipped: any text is valid, and JSON columns are serialized
    by the flattening step itself.
    """
    return [
        field
        for field in layout.fields
        if field.required or not (field.kind is Kind.TEXT or field.kind.is_json)
    ]


def _value_problems_sql(layout: TableLayout) -> str:
    def build_check_sql(field: Field) -> str:
        cell = f"cells.{field.name}"
        return struct_of(
            {
                "table_name": quoted(layout.name),
                "column_name": quoted(field.name),
                "problem": cell_error_code(
                    cell, str(field.required), is_convertible(cell, field.kind)
                ),
            }
        )

    fields = _get_fields_to_validate(layout)
    rows_sql = record_rows_sql(layout, [field.name for field in fields])
    checks_sql = f"array({', '.join(map(build_check_sql, fields))})"
    row_problems_sql = f"filter({checks_sql}, found -> found.problem IS NOT NULL)"
    return f"flatten(transform({rows_sql}, cells -> {row_problems_sql}))"


def count_value_problems(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Count ``missing`` and ``bad_value`` cells, and the files affected, per table and column."""
    table_exprs = [
        _value_problems_sql(t) for t in entity.layouts if _get_fields_to_validate(t)
    ]
    return (
        records_df.selectExpr("file_path", f"inline(concat({', '.join(table_exprs)}))")
        .groupBy("table_name", "column_name", "problem")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT file_path) AS n_files"),
            expr("min(file_path) AS first_file"),
        )
    )


def _unknown_fields_sql(layout: TableLayout) -> str:
    unknown_keys_sql = (
        f"array_except(map_keys(object), array({quoted_list(layout.header)}))"
    )
    names_sql = (
        f"flatten(transform({record_items_sql(layout)}, object -> {unknown_keys_sql}))"
    )
    struct_sql = struct_of({"table_name": quoted(layout.name), "field_name": "name"})
    return f"transform({names_sql}, name -> {struct_sql})"


def find_unknown_fields(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the fields that have no column in the entity's strict tables, with their counts."""
    table_exprs = [
        _unknown_fields_sql(layout) for layout in entity.layouts if layout.strict
    ]
    return (
        records_df.selectExpr("id", f"inline(concat({', '.join(table_exprs)}))")
        .groupBy("table_name", "field_name")
        .agg(expr("count(*) AS n_objects"), expr("count(DISTINCT id) AS n_entities"))
    )


def raise_on_unknown_fields(report_df: DataFrame) -> None:
    """Raise `UnknownFieldError` for the first row of a `find_unknown_fields` report, if any."""
    first_row = report_df.orderBy("table_name", "field_name").first()
    if first_row:
        raise UnknownFieldError(
            f"{first_row.table_name} has no column for {first_row.field_name!r}"
        )


def check_flattened_values(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Validate a snapshot before loading, reporting invalid values by column for all 31 tables."""
    archive = Archive(spark, archive_dir)

    def validate_entity(entity: Entity) -> DataFrame:
        keys = record_keys(filter(_get_fields_to_validate, entity.layouts))
        return count_value_problems(archive.kept_records(entity, keys), entity)

    return union_all(map(validate_entity, ENTITIES.values()))


def report_unknown_fields(
    spark: SparkSession, archive_dir: str, *, strict: bool = False
) -> DataFrame:
    """Report fields that flattening would silently drop. If ``strict``, raise on the first one."""
    archive = Archive(spark, archive_dir)

    def check_entity(entity: Entity) -> DataFrame:
        keys = record_keys(layout for layout in entity.layouts if layout.strict)
        return find_unknown_fields(archive.kept_records(entity, keys), entity)

    report_df = union_all(map(check_entity, OTHER_ENTITIES))
    if strict:
        raise_on_unknown_fields(report_df)
    return report_df
