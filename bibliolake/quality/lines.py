"""Audits of a snapshot's raw lines: line counts, malformed lines, key usage and dropped records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliolake.functions.conversion import to_timestamp
from bibliolake.functions.text import non_blank
from bibliolake.model.entities import ENTITIES, MIXED, OTHER_ENTITIES, KeepPolicy
from bibliolake.operators.records import (
    filter_malformed_lines,
    parse_lines,
    parse_members,
    parse_records,
    raise_on_malformed,
)
from bibliolake.operators.skew import lookup
from bibliolake.operators.versions import FILE_ORDER, min_row_per_key
from bibliolake.runtime.frames import union_all
from bibliolake.runtime.scratch import create_scratch_dir, stage, store
from bibliolake.sources.archive import Archive
from bibliolake.sources.snapshot import (
    snapshot_files_to_df,
    list_snapshot_files,
    read_snapshot,
)


def count_snapshot_lines(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each snapshot data file's shard and its blank, valid and malformed line counts."""
    files = [
        f
        for entity in ENTITIES.values()
        for f in list_snapshot_files(spark, snapshot_dir, entity)
    ]
    counts = (
        parse_lines(read_snapshot(spark, files), MIXED)
        .groupBy("file_path")
        .agg(
            expr("count(*) AS n_lines"),
            expr("count_if(NOT is_record AND reason IS NULL) AS n_blank"),
            expr("count_if(is_record) AS n_records"),
            expr("count(reason) AS n_malformed"),
        )
    )
    return (
        snapshot_files_to_df(spark, files).join(counts, "file_path", "left").fillna(0)
    )


def quarantine_malformed_lines(
    spark: SparkSession,
    archive_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine each non-blank line that is not a single JSON object, with location and reason.

    With ``strict``, raise `MalformedLineError` for the first such line after writing the output.
    """
    lines = Archive(spark, archive_dir).mixed_lines(ENTITIES.values())
    output_dir = output_dir or create_scratch_dir(spark, "quarantine")
    malformed_df = filter_malformed_lines(parse_lines(lines, MIXED), "entity")
    quarantine_df = store(malformed_df, f"{output_dir}/quarantine")
    if strict:
        raise_on_malformed(quarantine_df)
    return quarantine_df


def profile_snapshot_keys(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Profile schema drift by counting how often each top-level key is present, null or absent.

    Also reports the first and last folder in which each key appears. Every record is additionally
    counted once under a null key, which yields the record totals in the same scan.
    """
    records = parse_members(Archive(spark, archive_dir).mixed_lines(ENTITIES.values()))
    key_counts = stage(
        records.selectExpr(
            "entity", "folder_date", "inline(array_append(map_entries(members), NULL))"
        )
        .groupBy("entity", expr("key AS field_name"))
        .agg(
            expr("count(*) AS n_present"),
            expr("count_if(value IS NULL) AS n_null"),
            expr("min(folder_date) AS first_seen"),
            expr("max(folder_date) AS last_seen"),
        )
    )
    totals = key_counts.where("field_name IS NULL").selectExpr(
        "entity", "n_present AS n_records"
    )
    return (
        key_counts.where("field_name IS NOT NULL")
        .join(totals, "entity")
        .selectExpr(
            "entity",
            "field_name",
            "n_present",
            "n_null",
            "n_records - n_present AS n_absent",
            "first_seen",
            "last_seen",
        )
    )


def audit_dropped_records(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the records that flattening drops because of a blank or duplicate id.

    Each duplicate includes the location of the retained record. ``is_newer`` flags duplicates that
    were updated later than the retained record, meaning their updates never reach the tables.
    """
    lines = Archive(spark, archive_dir).mixed_lines(OTHER_ENTITIES)
    keep_first_entities = ", ".join(
        f"'{e.name}'" for e in OTHER_ENTITIES if e.keep is KeepPolicy.FIRST
    )
    records = stage(
        parse_records(lines, MIXED, ["updated_date"])
        .selectExpr(
            "entity",
            f"{non_blank('id')} AS entity_id",
            "file_path",
            "line_no",
            f"{to_timestamp('updated_date')} AS updated",
        )
        .where(f"entity_id IS NULL OR entity IN ({keep_first_entities})")
    )
    dedup_keys = ["entity", "entity_id"]
    records_with_id = records.where("entity_id IS NOT NULL")
    retained_df = min_row_per_key(records_with_id, dedup_keys, FILE_ORDER).toDF(
        *dedup_keys, "kept_file_path", "kept_line_no", "kept_updated"
    )
    duplicates_df = lookup(records_with_id, retained_df, dedup_keys).where(
        "file_path != kept_file_path OR line_no != kept_line_no"
    )
    return union_all([duplicates_df, records.where("entity_id IS NULL")]).selectExpr(
        "entity",
        "file_path",
        "line_no",
        "if(entity_id IS NULL, 'blank_id', 'repeated_id') AS reason",
        "entity_id",
        "kept_file_path",
        "kept_line_no",
        "coalesce(updated > kept_updated, if(entity_id IS NULL, NULL, false)) AS is_newer",
    )
