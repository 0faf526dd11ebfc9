"""Streaming tables built from an archive: current authors, daily update counts and source totals.

Records can arrive arbitrarily late, so there are no watermarks and late data is never dropped.
Results do not depend on how the lines are batched or ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from bibliolake.analytics.corpus import get_required_work_keys, work_versions
from bibliolake.functions.conversion import to_int, to_timestamp
from bibliolake.functions.text import non_blank, struct_of
from bibliolake.model.entities import AUTHORS, MIXED, WORKS
from bibliolake.operators.records import parse_records
from bibliolake.operators.versions import REVISION, max_row_per_key, drop_blank_ids
from bibliolake.runtime.frames import union_all
from bibliolake.sinks.versioned import BUCKET_COLUMN, TableChange, VersionedTables
from bibliolake.streaming.arrivals import read_archive_stream, start_versioned_sink

# Part of the stored table layout, so it must not change for an existing stream.
CONTRIBUTION_BUCKETS = 64

_SOURCE_TOTAL_COLUMNS = ("n_works", "n_open", "n_citations")


def _start_upserts(
    updates_df: DataFrame,
    output_dir: str,
    table_name: str,
    keys: Sequence[str],
    interval: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregation, whose micro-batches hold the new rows of the updated keys."""

    def build_upsert(
        tables: VersionedTables, batch_df: DataFrame
    ) -> dict[str, TableChange]:
        return {table_name: tables.upsert(table_name, keys, batch_df)}

    return start_versioned_sink(
        updates_df, output_dir, build_upsert, interval, reads_once=True
    )


def start_author_upserts(
    spark: SparkSession, archive_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each author's latest record and record count; see `read_current_authors`."""
    column_exprs = {
        "display_name": non_blank("display_name"),
        "last_known_institution": non_blank("last_known_institution.id"),
        "works_count": to_int("works_count"),
        "cited_by_count": to_int("cited_by_count"),
        "updated_date": to_timestamp("updated_date"),
    }
    records_df = parse_records(
        read_archive_stream(spark, archive_dir, [AUTHORS]), AUTHORS, list(column_exprs)
    )
    authors_df = (
        drop_blank_ids(records_df)
        .groupBy(expr("id AS author_id"))
        .agg(
            expr(f"max_by({struct_of(column_exprs)}, {REVISION}) AS latest"),
            expr("count(*) AS n_records"),
        )
        .selectExpr("author_id", "latest.*", "n_records")
    )
    return _start_upserts(authors_df, output_dir, "authors", ["author_id"], interval)


def read_current_authors(spark: SparkSession, output_dir: str) -> DataFrame:
    return (
        VersionedTables(spark, output_dir)
        .current("authors", ["author_id"])
        .drop("step")
    )


def start_daily_updates(
    spark: SparkSession, archive_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Count work and author records by update date; see `read_daily_updates`.

    A record is late if its folder date is after its update date.
    """
    lines_df = read_archive_stream(spark, archive_dir, [WORKS, AUTHORS])
    daily_counts_df = (
        parse_records(lines_df, MIXED, ["updated_date"])
        .selectExpr(
            "entity",
            "folder_date",
            f"date({to_timestamp('updated_date')}) AS update_day",
        )
        .where("update_day IS NOT NULL")
        .groupBy("entity", "update_day")
        .agg(
            expr("count(*) AS n_records"),
            expr("count_if(folder_date > update_day) AS n_late"),
            expr("max(datediff(folder_date, update_day)) AS max_delay_days"),
        )
    )
    return _start_upserts(
        daily_counts_df, output_dir, "days", ["entity", "update_day"], interval
    )


def read_daily_updates(spark: SparkSession, output_dir: str) -> DataFrame:
    return (
        VersionedTables(spark, output_dir)
        .current("days", ["entity", "update_day"])
        .drop("step")
    )


def start_source_totals(
    spark: SparkSession, archive_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain work, open-access and citation totals per primary source; see `read_source_totals`.

    A second table, bucketed by work id, stores each work's current contribution. A new revision
    retracts that contribution and adds its own, so a batch only reads the totals and the row groups
    that contain its works.
    """
    fact_columns = ("source_id", "is_oa", "cited_by_count")
    records_df = parse_records(
        read_archive_stream(spark, archive_dir, [WORKS]),
        WORKS,
        get_required_work_keys(fact_columns),
    )
    versions_df = work_versions(records_df, fact_columns).selectExpr(
        "work_id",
        "revision",
        f"struct({', '.join(fact_columns)}) AS facts",
        f"pmod(hash(work_id), {CONTRIBUTION_BUCKETS}) AS {BUCKET_COLUMN}",
    )
    return start_versioned_sink(
        versions_df, output_dir, _compute_totals_changes, interval
    )


def _compute_totals_changes(
    tables: VersionedTables, versions: DataFrame
) -> dict[str, TableChange]:
    def compute_deltas(df: DataFrame, facts_column: str, sign: int) -> DataFrame:
        return df.where(f"{facts_column} IS NOT NULL").selectExpr(
            f"{facts_column}.source_id",
            f"{sign}L AS n_works",
            f"if({facts_column}.is_oa, {sign}L, 0) AS n_open",
            f"{sign}L * coalesce({facts_column}.cited_by_count, 0) AS n_citations",
        )

    keys = ["work_id", BUCKET_COLUMN]
    baseline_dfs = []
    updates_df = max_row_per_key(versions, keys, "revision")
    if not tables.is_new:
        existing_df = tables.current("contributions", keys, among=versions)
        existing_df = existing_df.selectExpr(*keys, "struct(revision, facts) AS old")
        updates_df = updates_df.join(existing_df, keys, "left").where(
            "old IS NULL OR revision > old.revision"
        )
        baseline_dfs = [
            compute_deltas(updates_df, "old.facts", -1),
            tables.rows("totals").drop("step"),
        ]
    sum_exprs = (expr(f"sum({name}) AS {name}") for name in _SOURCE_TOTAL_COLUMNS)
    totals_df = (
        union_all([compute_deltas(updates_df, "facts", 1), *baseline_dfs])
        .groupBy("source_id")
        .agg(*sum_exprs)
    )
    return {
        "contributions": tables.upsert(
            "contributions", keys, updates_df.select(*versions.columns)
        ),
        "totals": TableChange(totals_df.where("n_works > 0"), replaces_all=True),
    }


def read_source_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    return VersionedTables(spark, output_dir).rows("totals").drop("step")
