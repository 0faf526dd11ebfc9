"""Report every violation in rejected CSV files, so that they can all be fixed at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliolake.functions.csv_text import table_key, strip_carriage_return
from bibliolake.functions.text import quoted_list
from bibliolake.model.layouts import LAYOUTS
from bibliolake.operators.csv_checks import (
    drop_header_records,
    record_violations_sql,
    with_csv_fields,
)
from bibliolake.operators.skew import lookup
from bibliolake.runtime.frames import create_literal_df, union_all
from bibliolake.sources.archive import Archive
from bibliolake.sources.csv_folder import (
    inspect_csv_units,
    list_csv_units,
    read_csv_records,
)

_VIOLATION_COLUMNS = (
    "file_name",
    "record_no",
    "column_name",
    "table_name",
    "problem",
    "field_text",
)


def _explode_violations(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "* EXCEPT (csv_text, fields)", f"inline({record_violations_sql()})"
    )


def find_csv_folder_violations(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Return one row per malformed record and per invalid field in a CSV folder's routed files.

    A file that cannot be split into records yields a single ``unreadable`` row with the reason.
    """
    units = inspect_csv_units(spark, list_csv_units(spark, csv_dir))
    unreadable_df = create_literal_df(
        spark,
        [
            (unit.name, unit.table, "unreadable", unit.fault)
            for unit in units
            if unit.fault
        ],
        "file_name string, table_name string, problem string, field_text string",
    )
    file_names_df = create_literal_df(
        spark,
        [
            (
                unit_no,
                part_no,
                unit.name if unit.name == file.name else f"{unit.name}/{file.name}",
            )
            for unit_no, unit in enumerate(units)
            for part_no, file in enumerate(unit.files)
        ],
        "unit_no int, part_no int, file_name string",
    )
    violations = _explode_violations(
        drop_header_records(with_csv_fields(read_csv_records(spark, units)))
    )
    return union_all(
        [violations.join(file_names_df, ["unit_no", "part_no"]), unreadable_df]
    ).select(*_VIOLATION_COLUMNS)


def get_routed_records(records: DataFrame) -> DataFrame:
    """Filter archived records to the files that a load would read, adding ``table_name``."""
    return records.selectExpr("*", f"{table_key('file_name')} AS table_name").where(
        f"endswith(file_name, '.gz') AND table_name IN ({quoted_list(LAYOUTS)})"
    )


def drop_header_rows(df: DataFrame, records: DataFrame) -> DataFrame:
    """Drop the rows of ``df`` derived from each file's lowest-numbered record in ``records``."""
    headers = records.groupBy("file_name").agg(expr("min(record_no) AS header_no"))
    joined_df = lookup(df, headers, "file_name", keys_like=records)
    return joined_df.where("record_no > header_no").drop("header_no")


def list_csv_violations(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the violations in archived records, as `find_csv_folder_violations` does for files.

    Each file's lowest-numbered record is treated as its header.
    """
    records = Archive(spark, archive_dir).csv_records()
    stripped_text = expr(strip_carriage_return("csv_text"))
    parsed_df = with_csv_fields(
        get_routed_records(records).withColumn("csv_text", stripped_text)
    )
    return drop_header_rows(_explode_violations(parsed_df), records).selectExpr(
        *_VIOLATION_COLUMNS
    )
