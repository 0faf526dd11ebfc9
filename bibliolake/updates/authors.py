"""Yearly counts and institution history derived from successive versions of author records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bibliolake.functions.conversion import to_int, to_timestamp
from bibliolake.functions.text import non_blank
from bibliolake.model.entities import AUTHORS
from bibliolake.operators.periods import build_validity_periods
from bibliolake.operators.records import parse_records
from bibliolake.operators.versions import (
    FILE_ORDER,
    REVISION,
    max_row_per_key,
    drop_blank_ids,
)
from bibliolake.runtime.scratch import create_scratch_dir, store
from bibliolake.sinks.versioned import VersionedTables
from bibliolake.sources.archive import Archive
from bibliolake.updates.releases import DEFAULT_CUTOFF, earlier_release_predicate

_TABLE_NAME = "authors_counts_by_year"
_KEY_COLUMNS = ["author_id", "year"]
_COUNT_COLUMNS = ["works_count", "cited_by_count", "oa_works_count"]


class YearlyCountsStore:
    """Author counts by year. Records only list recent years, so this store retains older ones."""

    def __init__(self, spark: SparkSession, folder: str):
        self._tables = VersionedTables(spark, folder)

    def counts(self) -> DataFrame:
        """Return a snapshot with one row per author and year, unaffected by later merges."""
        return self._tables.current(_TABLE_NAME, _KEY_COLUMNS).select(
            *_KEY_COLUMNS, *_COUNT_COLUMNS
        )

    def merge(self, lines_df: DataFrame) -> None:
        """Upsert counts from raw lines, keeping each year's latest version even if it is blank."""
        records_df = drop_blank_ids(
            parse_records(lines_df, AUTHORS, ["updated_date", "counts_by_year"])
        )
        versions_df = records_df.selectExpr(
            "id",
            f"{REVISION} AS revision",
            "posexplode(counts_by_year) AS (place, entry)",
        ).selectExpr(
            "id AS author_id",
            *(
                f"{to_int(f'entry.{name}')} AS {name}"
                for name in ["year", *_COUNT_COLUMNS]
            ),
            "struct(revision, place) AS version",
        )
        latest_df = max_row_per_key(
            versions_df.where("year IS NOT NULL"), _KEY_COLUMNS, "version"
        )
        if not self._tables.is_new:
            existing_df = self._tables.current(_TABLE_NAME, _KEY_COLUMNS).selectExpr(
                *_KEY_COLUMNS, "version AS stored"
            )
            joined_df = latest_df.join(existing_df, _KEY_COLUMNS, "left")
            latest_df = joined_df.where("stored IS NULL OR version > stored").drop(
                "stored"
            )
        self._tables.commit(
            {_TABLE_NAME: self._tables.upsert(_TABLE_NAME, _KEY_COLUMNS, latest_df)}
        )


def merge_author_yearly_counts(
    spark: SparkSession,
    archive_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the earlier release into a `YearlyCountsStore`, then merge in the later partitions.

    Returns the merged counts, each marked as ``inserted``, ``updated`` or ``unchanged``.
    """
    lines_df = Archive(spark, archive_dir).lines(AUTHORS)
    counts_store = YearlyCountsStore(
        spark, output_dir or create_scratch_dir(spark, "counts")
    )
    counts_expr = f"struct({', '.join(_COUNT_COLUMNS)})"
    counts_store.merge(lines_df.where(earlier_release_predicate(cutoff)))
    baseline_df = counts_store.counts().selectExpr(
        *_KEY_COLUMNS, f"{counts_expr} AS earlier"
    )
    counts_store.merge(lines_df.where(f"NOT {earlier_release_predicate(cutoff)}"))
    action_expr = f"if(earlier IS NULL, 'inserted', if(earlier <=> {counts_expr}, 'unchanged', 'updated'))"
    joined_df = counts_store.counts().join(baseline_df, _KEY_COLUMNS, "left")
    return joined_df.selectExpr(
        *_KEY_COLUMNS, *_COUNT_COLUMNS, f"{action_expr} AS action"
    )


def build_author_institution_history(
    spark: SparkSession, archive_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build and store the validity periods (SCD Type 2) of each author's last known institution.

    Records are ordered by their update timestamp, regardless of folder date. Records without a
    timestamp are dropped, and ties are resolved by keeping the last record in file order.
    """
    fields = ["updated_date", "last_known_institution"]
    records_df = drop_blank_ids(
        Archive(spark, archive_dir).records(AUTHORS, fields)
    ).selectExpr(
        "id AS author_id",
        f"{to_timestamp('updated_date')} AS updated",
        f"{non_blank('last_known_institution.id')} AS institution_id",
        f"{FILE_ORDER} AS place",
    )
    versions_df = max_row_per_key(
        records_df.where("updated IS NOT NULL"), ["author_id", "updated"], "place"
    )
    history_df = build_validity_periods(
        versions_df, "author_id", "updated", "institution_id"
    )
    return store(
        history_df,
        f"{output_dir or create_scratch_dir(spark, 'history')}/institution_history",
    )
