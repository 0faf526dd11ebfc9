"""Repair tables left inconsistent by overlapping or partially rejected loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from bibliolake.model.layouts import LAYOUTS, Grain, TableLayout
from bibliolake.operators.skew import lookup
from bibliolake.quality.comparison import row_text
from bibliolake.runtime.frames import union_all
from bibliolake.runtime.parallel import map_concurrently
from bibliolake.runtime.scratch import read_parquet, store, create_temp_dir
from bibliolake.sinks.warehouse import Warehouse

_REMOVAL_SCHEMA = "reason string, n_before bigint, n_after bigint"


def repair_warehouse(
    spark: SparkSession, source_namespace: str, target_namespace: str
) -> DataFrame:
    """Copy ``source_namespace`` to an empty namespace, dropping rows that violate key constraints.

    Returns the result of `read_removed_rows`. Values are compared exactly, with null-safe equality.
    A row is removed for the first reason that applies:

    ``orphan``
        Its first column matches no id in its entity's root table. Other foreign keys may dangle.
    ``conflict``
        A different row has the same declared key and ranks higher, by ``updated_date`` if present
        and then column by column, with nulls lowest. The result is independent of load order.
    ``copy``
        It is an exact duplicate of another row.

    Duplicates are aggregated before any shuffle, and skewed join keys are split across tasks.
    """
    source = Warehouse(spark, source_namespace)
    target = Warehouse(spark, target_namespace).create_namespace()
    if target.table_names():
        raise ValueError(
            f"cannot repair into {target_namespace}: it already holds tables"
        )
    tables = source.tables()
    if missing_tables := sorted(LAYOUTS.keys() - tables.keys()):
        raise ValueError(f"{source_namespace} lacks the tables {missing_tables}")
    target.create_tables(n_buckets=source.n_buckets)

    def repair_table(layout: TableLayout) -> None:
        with create_temp_dir(spark, "repair") as temp_dir:
            flagged_df = _flag_rows_for_removal(
                tables[layout.name], layout, tables[layout.entity]
            )
            flagged_df = store(flagged_df, f"{temp_dir}/rows")
            valid_df = flagged_df.where("n_after = 1").select(
                *(field.name for field in layout.columns)
            )
            target.append(layout.name, valid_df)
            store(
                flagged_df.where("reason IS NOT NULL"),
                _removed_rows_path(target, layout),
            )

    map_concurrently(spark, repair_table, LAYOUTS.values())
    return read_removed_rows(spark, target_namespace)


def read_removed_rows(spark: SparkSession, namespace: str) -> DataFrame:
    """Return each distinct row that a repair removed or deduplicated, formatted by `row_text`.

    The original typed rows are stored under ``_removed/<table>`` in the warehouse directory.
    """
    warehouse = Warehouse(spark, namespace)

    def read_table_removals(layout: TableLayout) -> DataFrame:
        schema = f"{layout.schema}, {_REMOVAL_SCHEMA}"
        path = _removed_rows_path(warehouse, layout)
        return read_parquet(spark, schema, path).selectExpr(
            f"'{layout.name}' AS table_name",
            f"{layout.parent_column} AS entity_id",
            f"{row_text(layout)} AS row_text",
            "reason",
            "n_before",
            "n_after",
        )

    return union_all(map_concurrently(spark, read_table_removals, LAYOUTS.values()))


def _removed_rows_path(warehouse: Warehouse, layout: TableLayout) -> str:
    return f"{warehouse.location}/_removed/{layout.name}"


def _flag_rows_for_removal(
    table_df: DataFrame, layout: TableLayout, root_df: DataFrame
) -> DataFrame:
    """Return distinct rows with before/after counts and a ``reason`` if any occurrence is removed."""
    columns = [field.name for field in layout.columns]
    df = distinct_df = table_df.groupBy(*columns).agg(expr("count(*) AS n_before"))
    removal_conditions = {}
    if layout.grain is not Grain.RECORD:
        parent_ids_df = root_df.selectExpr(
            f"id AS {layout.parent_column}", "true AS has_parent"
        ).distinct()
        df = lookup(df, parent_ids_df, layout.parent_column, "left", keys_like=table_df)
        removal_conditions["orphan"] = "has_parent IS NULL"
    if layout.key:
        key_col = struct(*layout.key).alias("key")
        recency_exprs = ["updated_date AS recency"] if "updated_date" in columns else []
        sort_key = f"struct({', '.join([*recency_exprs, *columns])})"
        conflicts_df = (
            distinct_df.groupBy(key_col)
            .agg(expr(f"max({sort_key}) AS greatest"), expr("count(*) AS n_rivals"))
            .where("n_rivals > 1")
        )
        df = lookup(
            df.select("*", key_col),
            conflicts_df,
            "key",
            "left",
            keys_like=table_df.select(key_col),
        )
        removal_conditions["conflict"] = f"{sort_key} != greatest"
    removal_conditions["copy"] = "n_before > 1"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in removal_conditions.items()
    )
    return df.selectExpr(
        *columns, f"CASE {when_clauses} END AS reason", "n_before"
    ).selectExpr("*", "if(reason IN ('orphan', 'conflict'), 0L, 1L) AS n_after")
