"""Schema drift detection across a snapshot's folders, including nested fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from bibliolake.model.entities import ENTITIES, WORKS
from bibliolake.operators.json_paths import ROOT_PATH, count_json_paths
from bibliolake.sources.archive import Archive

# An abstract's inverted index is keyed by word, so its keys are data rather than schema fields.
_IS_DICTIONARY_SQL = (
    f"entity = '{WORKS.name}' AND node.path = '{ROOT_PATH}.abstract_inverted_index'"
)


def track_nested_schema_drift(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List every JSON path and type per entity and folder, flagging new paths and types.

    ``change`` is ``initial`` in the entity's first folder with any record. In later folders it is
    ``new_path`` if no earlier folder has the path, ``new_type`` if none has it with that type, and
    ``known`` otherwise. All records are counted regardless of id; see `count_json_paths`.
    """
    lines = Archive(spark, archive_dir).mixed_lines(ENTITIES.values())
    path_counts = count_json_paths(
        lines.select("entity", "folder_date", "line"), _IS_DICTIONARY_SQL
    )
    root_counts = path_counts.where(col("json_path") == ROOT_PATH)
    first_folders = root_counts.groupBy("entity").agg(
        F.min("folder_date").alias("first_folder")
    )

    def is_first_seen_sql(*columns: str) -> str:
        return f"folder_date = min(folder_date) OVER (PARTITION BY entity, {', '.join(columns)})"

    return (
        path_counts.where(col("json_path") != ROOT_PATH)
        .join(broadcast(first_folders), "entity")
        .selectExpr(
            *path_counts.columns,
            f"""CASE WHEN folder_date = first_folder THEN 'initial'
                     WHEN {is_first_seen_sql("json_path")} THEN 'new_path'
                     WHEN {is_first_seen_sql("json_path", "json_type")} THEN 'new_type'
                     ELSE 'known' END AS change""",
        )
    )
