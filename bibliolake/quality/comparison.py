"""Row-level comparison of two copies of the tables, for validating a migration or a restore."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliolake.model.layouts import LAYOUTS, Field, Kind, TableLayout
from bibliolake.runtime.frames import union_all
from bibliolake.runtime.parallel import map_concurrently
from bibliolake.sinks.warehouse import Warehouse

# A double's shortest representation is exact up to this many digits; larger floats are formatted
# in two parts.
_EXACT_DIGITS = 15


def compare_namespaces(spark: SparkSession, original: str, migrated: str) -> DataFrame:
    """Return the distinct rows whose counts differ between the tables of two namespaces.

    Rows are compared by exact typed value, using null-safe equality. Each is reported with its
    ``table_name``, its first column as ``entity_id``, a CSV-style ``row_text`` with floats at six
    decimals, and the counts ``n_original`` and ``n_migrated``. Both sides are unioned into one
    aggregation, so heavily duplicated rows are partially aggregated before the shuffle.
    """
    readers = (Warehouse(spark, namespace).table for namespace in (original, migrated))
    return compare_tables(spark, LAYOUTS.values(), *readers)


def compare_tables(
    spark: SparkSession,
    layouts: Iterable[TableLayout],
    read_original: Callable[[str], DataFrame],
    read_migrated: Callable[[str], DataFrame],
) -> DataFrame:
    """Compare one or more tables as in `compare_namespaces`, reading each side by table name."""

    def serialize_rows(layout: TableLayout) -> DataFrame:
        combined_df = union_all(
            read_table(layout.name).selectExpr("*", f"{is_original} AS is_original")
            for read_table, is_original in (
                (read_original, True),
                (read_migrated, False),
            )
        )
        return combined_df.selectExpr(
            f"'{layout.name}' AS table_name",
            f"{layout.parent_column} AS entity_id",
            f"{row_text(layout)} AS row_text",
            f"concat_ws(',', {', '.join(map(_exact_value_sql, layout.columns))}) AS unshown",
            "is_original",
        )

    return (
        union_all(map_concurrently(spark, serialize_rows, layouts))
        .groupBy("table_name", "entity_id", "row_text", "unshown")
        .agg(
            expr("count_if(is_original) AS n_original"),
            expr("count_if(NOT is_original) AS n_migrated"),
        )
        .where("n_original != n_migrated")
        .drop("unshown")
    )


def row_text(layout: TableLayout) -> str:
    """Build SQL that formats a typed row as CSV-style text, with floats at six decimals."""
    return f"concat_ws(',', {', '.join(map(_display_text_sql, layout.columns))})"


def _display_text_sql(field: Field) -> str:
    column = field.name
    if field.kind is Kind.FLOAT:
        text_sql = _round_six_decimals_sql(column)
    elif field.kind is Kind.TIMESTAMP:
        # Avoid date_format, which shifts times that fall in the session time zone's DST gap.
        text_sql = f"left(string({column}), 19) || '.' || rpad(substr(string({column}), 21), 6, '0')"
    elif field.kind.spark_type == "string":
        quoted_sql = f"""concat('"', replace({column}, '"', '""'), '"')"""
        text_sql = rf"""if({column} RLIKE '[,"\r\n]', {quoted_sql}, {column})"""
    else:
        text_sql = f"string({column})"
    return f"coalesce({text_sql}, '')"


def _exact_value_sql(field: Field) -> str:
    """Build SQL for what the display text omits: full float precision, or null versus empty."""
    if field.kind is Kind.FLOAT:
        return f"coalesce(string(if({field.name} = 0, 0F, {field.name})), '')"
    return f"nvl2({field.name}, '', '-')"


def _round_six_decimals_sql(column: str) -> str:
    """Build SQL that rounds a 32-bit float's exact value to six decimals, half away from zero."""
    magnitude = f"abs(double({column}))"
    limb_base = f"{10**_EXACT_DIGITS}BD"
    exponent = f"(int(log2({magnitude})) - 30)"
    power_of_two = " * ".join(
        f"CAST(shiftleft(1L, int({half_exponent})) AS decimal(15))"
        for half_exponent in (f"{exponent} DIV 2", f"{exponent} - {exponent} DIV 2")
    )
    mantissa = f"bigint({magnitude} / pow(2, {exponent}))"
    low = f"({mantissa} * (({power_of_two}) % {limb_base}))"
    high = f"{mantissa} * CAST(({power_of_two}) DIV {limb_base} AS decimal(15)) + {low} DIV {limb_base}"
    return f"""CASE
        WHEN {magnitude} < 5e-7 THEN '0.000000'
        WHEN {magnitude} >= {limb_base} AND {magnitude} < double('Infinity') THEN concat(
            if({column} < 0, '-', ''), {high}, lpad({low} % {limb_base}, {_EXACT_DIGITS}, '0'), '.000000')
        WHEN {column} IS NOT NULL THEN format_string('%.6f', double({column})) END"""
