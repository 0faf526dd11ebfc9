"""Apply a release's id merges and deletions to the warehouse tables.

First, only the id columns are joined with the resolved merge targets to find the affected tables.
Only those tables are written to a staging directory in the warehouse. The staged copies are
recorded in a journal before any table is overwritten, so an interrupted job loses no data: the next
run completes the pending overwrites first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliolake.functions.json_text import is_json, replace_json_field
from bibliolake.functions.text import non_blank, quoted_list, struct_of
from bibliolake.model.entities import ENTITIES
from bibliolake.model.layouts import LAYOUTS, FOREIGN_KEYS, TableLayout
from bibliolake.operators.skew import lookup
from bibliolake.runtime.frames import union_all
from bibliolake.runtime.journal import Journal
from bibliolake.runtime.parallel import map_concurrently
from bibliolake.runtime.scratch import stage, stage_measured, store
from bibliolake.runtime.storage import Storage, literal_path
from bibliolake.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class MergeReport:
    """The changes made by `apply_merges` and the ids it could not resolve.

    Attributes:
        changes: per ``table_name``, ``column_name`` and ``old_id``, the ``action`` (``removed`` or
            ``redirected``), the surviving ``new_id``, the ``n_rows`` affected, and ``n_after``,
            the number of values in that column that now reference the surviving id.
        unmerged: each ``entity`` and ``id`` whose merge chain leads to a cycle.
    """

    changes: DataFrame
    unmerged: DataFrame


def resolve_merge_notices(notices_df: DataFrame) -> DataFrame:
    """Resolve each retired ``entity`` and ``id`` to its ``survivor``, with an ``is_settled`` flag.

    If an id has several notices, the latest is used, with ties broken by the greatest target. A
    blank target deletes the id, which then has no survivor. Merge chains of any length are resolved
    by pointer jumping (doubling the hops in each iteration), even if they end at an unknown or
    deleted id. Ids that lead to a cycle or merge into themselves have ``is_settled`` set to false.
    """
    unresolved_count_expr = "count_if(NOT is_settled)"
    merge_targets_df, metrics = stage_measured(
        notices_df.where(f"id != '' AND entity IN ({quoted_list(ENTITIES)})")
        .groupBy("entity", "id")
        .agg(expr("max(struct(merge_date, merged_into_id)).merged_into_id AS target"))
        .selectExpr("entity", "id", f"{non_blank('target')} AS survivor")
        .selectExpr("*", "survivor IS NULL AS is_settled"),
        n_open=unresolved_count_expr,
    )
    prev_unresolved_count = None
    while metrics["n_open"] not in (0, prev_unresolved_count):
        prev_unresolved_count = metrics["n_open"]
        next_hop_df = merge_targets_df.where("survivor IS NOT NULL").toDF(
            "entity", "survivor", "further", "ends"
        )
        merge_targets_df, metrics = stage_measured(
            lookup(
                merge_targets_df, next_hop_df, ["entity", "survivor"], "left"
            ).selectExpr(
                "entity",
                "id",
                "coalesce(further, survivor) AS survivor",
                "coalesce(ends, true) AS is_settled",
            ),
            n_open=unresolved_count_expr,
        )
    return merge_targets_df


def apply_merges(
    spark: SparkSession, namespace: str, notices_df: DataFrame
) -> MergeReport:
    """Remove all rows of merged and deleted ids, and redirect foreign keys to the surviving ids.

    ``notices_df`` has ``entity``, ``id``, ``merged_into_id`` and ``merge_date``; see
    `resolve_merge_notices`. References to deleted ids are kept, as are any resulting duplicates and
    self-references. Only affected tables are overwritten, and reapplying the same notices changes
    no table. Unresolved ids are also written to ``_merges/unmerged`` in the warehouse directory.
    """
    warehouse = Warehouse(spark, namespace)
    merges_dir = f"{warehouse.location}/_merges"
    journal = Journal(spark, merges_dir)
    if pending_entry := journal.latest():
        _overwrite_tables(warehouse, journal, **pending_entry)

    merge_targets_df = resolve_merge_notices(notices_df)
    unmerged_df = store(
        merge_targets_df.where("NOT is_settled").select("entity", "id"),
        f"{merges_dir}/unmerged",
    )

    def read_with_merge_targets(name: str) -> DataFrame:
        return _join_merge_targets(
            warehouse.table(name), LAYOUTS[name], merge_targets_df.where("is_settled")
        )

    table_names = [name for name in warehouse.table_names() if name in LAYOUTS]
    tables = dict(
        zip(table_names, map_concurrently(spark, read_with_merge_targets, table_names))
    )
    changes_df = stage(_summarize_changes(tables))
    changed_tables = [
        row.table_name for row in changes_df.select("table_name").distinct().collect()
    ]
    staging_dir = Storage(spark, merges_dir).new_folder(merges_dir, "drafts")
    map_concurrently(
        spark,
        lambda name: store(tables[name], f"{staging_dir.path}/{name}"),
        changed_tables,
    )
    journal.append({"drafts": staging_dir.path, "names": changed_tables})
    _overwrite_tables(warehouse, journal, staging_dir.path, changed_tables)
    staging_dir.remove()
    return MergeReport(changes_df, unmerged_df)


def _is_json_object_sql(column: str) -> str:
    return rf"({column} RLIKE r'\A\s*\{{' AND {is_json(column)})"


def _join_merge_targets(
    table_df: DataFrame, layout: TableLayout, merge_targets_df: DataFrame
) -> DataFrame:
    """Left join the merge targets on the parent column and on each foreign key.

    For each such column ``c``, adds ``id_of_c`` and ``fate_of_c`` (null unless the id is retired).
    """
    entity_by_column = {
        layout.parent_column: layout.entity,
        **FOREIGN_KEYS.get(layout.name, {}),
    }

    def extract_id_sql(column: str) -> str:
        if column != layout.maybe_object:
            return column
        return f"if({_is_json_object_sql(column)}, get_json_object({column}, '$.id'), {column})"

    joined_df = keyed_df = table_df.selectExpr(
        "*", *(f"{extract_id_sql(c)} AS id_of_{c}" for c in entity_by_column)
    )
    for column, entity in entity_by_column.items():
        entity_targets_df = merge_targets_df.where(f"entity = '{entity}'").selectExpr(
            f"id AS id_of_{column}", f"struct(survivor) AS fate_of_{column}"
        )
        joined_df = lookup(
            joined_df, entity_targets_df, f"id_of_{column}", "left", keys_like=keyed_df
        )
    return joined_df


def _overwrite_tables(
    warehouse: Warehouse, journal: Journal, drafts: str, names: Sequence[str]
) -> None:
    def overwrite_table(name: str) -> None:
        layout = LAYOUTS[name]

        def redirect_column_sql(column: str) -> str:
            if column not in FOREIGN_KEYS.get(name, {}):
                return column
            new_value = survivor_id = f"fate_of_{column}.survivor"
            if column == layout.maybe_object:
                new_value = f"if({_is_json_object_sql(column)}, {replace_json_field(column, 'id', new_value)}, {new_value})"
            return f"if({survivor_id} IS NULL, {column}, {new_value}) AS {column}"

        staged_df = warehouse.spark.read.parquet(literal_path(f"{drafts}/{name}"))
        retained_df = staged_df.where(f"fate_of_{layout.parent_column} IS NULL")
        warehouse.replace(
            name,
            retained_df.selectExpr(
                *map(redirect_column_sql, warehouse.table(name).columns)
            ),
        )

    map_concurrently(warehouse.spark, overwrite_table, names)
    journal.append({})


def _summarize_changes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count id values by the action applied to them. Unchanged values count towards ``n_after``."""

    def unpivot_id_columns(name: str) -> DataFrame:
        parent_column = LAYOUTS[name].parent_column
        is_removed = f"fate_of_{parent_column} IS NOT NULL"

        def change_struct_sql(column: str) -> str:
            survivor_id = f"fate_of_{column}.survivor"
            action_expr = f"if({is_removed}, 'removed', nvl2({survivor_id}, 'redirected', 'kept'))"
            fields = {"column_name": f"'{column}'", "old_id": f"id_of_{column}"}
            return struct_of({**fields, "action": action_expr, "new_id": survivor_id})

        changes_expr = f"array({', '.join(map(change_struct_sql, [parent_column, *FOREIGN_KEYS.get(name, {})]))})"
        return tables[name].selectExpr(
            f"'{name}' AS table_name",
            f"inline(if({is_removed}, array({change_struct_sql(parent_column)}), {changes_expr}))",
        )

    group_keys = ["table_name", "column_name"]
    counts_df = stage(
        union_all(map(unpivot_id_columns, tables))
        .where("old_id IS NOT NULL")
        .groupBy(*group_keys, "old_id", "action", "new_id")
        .agg(expr("count(*) AS n_rows"))
    )
    post_merge_counts_df = (
        counts_df.where("action != 'removed'")
        .groupBy(*group_keys, expr("coalesce(new_id, old_id) AS new_id"))
        .agg(expr("sum(n_rows) AS n_after"))
    )
    affected_df = lookup(
        counts_df.where("action != 'kept'"),
        post_merge_counts_df,
        [*group_keys, "new_id"],
        "left",
    )
    return affected_df.selectExpr(*counts_df.columns, "coalesce(n_after, 0) AS n_after")
