"""Rebuild nested records from flat tables: the inverse of `unnest`, using the same layouts.

Every aggregation and join is keyed on the record id, so tables bucketed by it are not shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bibliolake.functions.text import quoted, struct_of
from bibliolake.model.entities import WORKS
from bibliolake.model.layouts import SELF_PATH, Grain, TableLayout


def build_nested_works(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per work with a non-null id, with a column for each top-level record key.

    A list with no child rows is empty, and an object with none is null. Lists are sorted because
    the tables do not preserve order. Orphaned child rows are dropped. The job fails if there are
    multiple rows where only one is allowed, for example when a work was loaded twice.
    """
    root, *children = WORKS.layouts
    records = _collect_by_id(tables[root.name], root).select("id", "value.*")
    for layout in children:
        value_sql = (
            "value" if layout.grain is Grain.OBJECT else "coalesce(value, array())"
        )
        # A broadcast is no faster than a bucketed join, and these lists use a lot of memory.
        joined = records.join(
            _collect_by_id(tables[layout.name], layout).hint("merge"), "id", "left"
        )
        records = joined.selectExpr(
            "* EXCEPT (value)", f"{value_sql} AS {layout.source}"
        )
    return records


def _collect_by_id(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Aggregate a table's rows into one nested ``value``, an object or a list, per ``id``."""
    df = df.withColumnRenamed(layout.parent_column, "id").where("id IS NOT NULL")
    if layout.fan_out:
        df = _collapse_exploded_rows(df, layout)
    if layout.grain is Grain.ELEMENT:
        value_sql = f"sort_array(collect_list({_nested_item_sql(layout)}))"
    else:
        error_sql = (
            f"raise_error(id || {quoted(f' has several rows in {layout.name}')})"
        )
        value_sql = (
            f"if(count(*) > 1, {error_sql}, any_value({_nested_item_sql(layout)}))"
        )
    return df.groupBy("id").agg(expr(f"{value_sql} AS value"))


def _collapse_exploded_rows(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Merge rows that differ only in the fan-out id. Rows where it is null stay separate."""
    group_cols = ["id", *(name for name in layout.header[1:] if name != layout.fan_out)]
    grouped = df.groupBy(*group_cols).agg(
        expr(f"sort_array(collect_list({layout.fan_out})) AS ids"),
        expr(f"int(count_if({layout.fan_out} IS NULL)) AS n_without"),
    )
    id_lists_sql = "concat(array_repeat(ids, least(size(ids), 1)), array_repeat(array(), n_without))"
    return grouped.selectExpr(
        *group_cols, f"explode({id_lists_sql}) AS {layout.fan_out}"
    )


def _nested_item_sql(layout: TableLayout) -> str:
    """Return SQL that rebuilds the source object or scalar of one row."""
    members = {}
    for field in layout.fields[1:]:
        if field.path == SELF_PATH:
            return field.name
        key, _, inner_key = field.path.partition(".")
        if field.name == layout.fan_out:
            members[key] = (
                f"transform({field.name}, one -> {struct_of({inner_key: 'one'})})"
            )
        else:
            members[key] = (
                struct_of({inner_key: field.name}) if inner_key else field.name
            )
    return struct_of(members)
