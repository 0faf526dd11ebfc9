"""Incremental upserts into the twelve works tables, which hold the latest version of each work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliolake.functions.text import distinct_ids
from bibliolake.model.entities import WORKS, record_keys
from bibliolake.model.layouts import LAYOUTS
from bibliolake.operators.records import parse_records
from bibliolake.operators.unnest import flatten_to_typed_rows
from bibliolake.operators.versions import REVISION, get_latest_records, drop_blank_ids
from bibliolake.quality.inventory import with_child_counts
from bibliolake.runtime.frames import coalesce_if_small
from bibliolake.runtime.scratch import create_scratch_dir, stage_measured
from bibliolake.sinks.versioned import TableChange, VersionedTables
from bibliolake.sources.archive import Archive
from bibliolake.updates.releases import DEFAULT_CUTOFF, earlier_release_predicate

# Compact the tables once the fraction of superseded works or the step count hits these limits.
MAX_WITHDRAWN_SHARE, MAX_STEPS = 0.25, 256


class WorksStore:
    """Store the latest record of each work, flattened into twelve tables under one directory.

    Two additional tables hold metadata: ``revisions`` tracks the source record of each work's rows,
    and ``withdrawn`` holds tombstones for superseded rows that compaction has not yet removed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._tables = VersionedTables(spark, folder)

    @property
    def last_merge(self) -> int:
        """The step number of the last merge that committed changes."""
        return self._tables.last_step

    def table(self, name: str) -> DataFrame:
        df = self._tables.rows(name)
        if self._tables.first_step(name) < self.last_merge:
            join_keys = [LAYOUTS[name].parent_column, "step"]
            tombstones_df = (
                self._tables.rows("withdrawn")
                .select("id", "stored_step")
                .toDF(*join_keys)
            )
            df = df.join(tombstones_df, join_keys, "left_anti")
        return df.drop("step")

    def revisions(self) -> DataFrame:
        """Return each work's ``id``, ``revision``, ``was_new`` flag and last write ``step``."""
        return self._tables.current("revisions", ["id"])

    def merge(self, lines_df: DataFrame, rewrite: bool | None = None) -> int:
        """Upsert raw lines and return the number of works inserted or replaced.

        A work and all its child rows are replaced only by a record with a later revision, so the
        merge is idempotent. All tables are committed atomically.

        By default, new rows are appended and `table` filters out superseded rows on read. Once
        enough superseded rows accumulate, the tables are compacted to remove them. Set ``rewrite``
        to force or disable compaction.
        """
        upserts_df, counts = stage_measured(
            self._newer_than_stored(lines_df),
            n_winners="count(*)",
            n_replaced="count(stored_step)",
        )
        n_upserts = counts["n_winners"]
        if not n_upserts and not self._tables.is_new:
            return 0
        upserts_df = coalesce_if_small(upserts_df, n_upserts)
        if self._tables.is_new:
            rewrite = False
        elif rewrite is None:
            rewrite = self._is_due_for_rewrite(counts["n_replaced"])
        replaced_df = upserts_df.where("stored_step IS NOT NULL").select(
            "id", "stored_step"
        )
        revisions_df = upserts_df.selectExpr(
            "id", "revision", "stored_step IS NULL AS was_new"
        )
        changes = {
            "revisions": self._tables.upsert("revisions", ["id"], revisions_df),
            "withdrawn": TableChange(
                replaced_df.where("false") if rewrite else replaced_df, rewrite
            ),
        }
        for layout in WORKS.layouts:
            df = flatten_to_typed_rows(upserts_df, layout)
            if rewrite:
                replaced_ids = replaced_df.selectExpr(f"id AS {layout.parent_column}")
                df = df.union(
                    self.table(layout.name).join(
                        replaced_ids, replaced_ids.columns, "left_anti"
                    )
                )
            changes[layout.name] = TableChange(df, rewrite)
        self._tables.commit(changes)
        return n_upserts

    def _is_due_for_rewrite(self, n_replaced: int) -> bool:
        """Check whether compaction is due. Row counts use Parquet footers, so no data is read."""
        n_tombstones = self._tables.rows("withdrawn").count() + n_replaced
        is_stale = (
            n_tombstones > MAX_WITHDRAWN_SHARE * self._tables.rows("works").count()
        )
        return (
            is_stale or self.last_merge - self._tables.first_step("works") >= MAX_STEPS
        )

    def _newer_than_stored(self, lines_df: DataFrame) -> DataFrame:
        keys = [key for key in record_keys(WORKS.layouts) if key != "id"]
        incoming_df = get_latest_records(
            parse_records(lines_df, WORKS, [*keys, "updated_date"]), *keys
        )
        if self._tables.is_new:
            return incoming_df.selectExpr("*", "CAST(NULL AS bigint) AS stored_step")
        stored_df = self.revisions().selectExpr(
            "id", "revision AS stored", "step AS stored_step"
        )
        newer_df = incoming_df.join(stored_df, "id", "left").where(
            "stored IS NULL OR revision > stored"
        )
        return newer_df.drop("stored")


def refresh_works_upsert(
    spark: SparkSession,
    archive_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the earlier release into a `WorksStore`, then upsert the later partitions.

    Returns every work in the merged tables with its child row counts and the action taken by the
    second merge: ``inserted``, ``replaced`` or ``kept``.
    """
    lines_df = Archive(spark, archive_dir).lines(WORKS)
    store = WorksStore(spark, output_dir or create_scratch_dir(spark, "works"))
    store.merge(lines_df.where(earlier_release_predicate(cutoff)))
    base_step = store.last_merge
    store.merge(lines_df.where(f"NOT {earlier_release_predicate(cutoff)}"))

    tables = {layout.name: store.table(layout.name) for layout in WORKS.layouts}
    action_expr = (
        f"if(step <= {base_step}, 'kept', if(was_new, 'inserted', 'replaced'))"
    )
    works_df = tables["works"].join(store.revisions(), "id")
    report_df = works_df.selectExpr(
        "id AS work_id",
        f"{action_expr} AS action",
        "revision.updated_date",
        "title",
        "cited_by_count",
    )
    return with_child_counts(report_df, tables)


def reference_changes(
    spark: SparkSession, archive_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Return references ``added`` or ``removed`` since the earlier release, for its works.

    A single aggregation finds each work's latest reference list in both releases, avoiding a join.
    """

    def tag_changes(ids_expr: str, change_type: str) -> str:
        return f"transform({ids_expr}, cited -> struct(cited AS referenced_work_id, {change_type} AS change))"

    records_df = Archive(spark, archive_dir).records(
        WORKS, ["updated_date", "referenced_works"]
    )
    added_expr = tag_changes("array_except(later, earlier)", "'added'")
    removed_expr = tag_changes("array_except(earlier, later)", "'removed'")
    return (
        drop_blank_ids(records_df)
        .selectExpr(
            "id AS work_id",
            f"{distinct_ids('referenced_works')} AS listed",
            f"{REVISION} AS revision",
            f"{earlier_release_predicate(cutoff)} AS is_early",
        )
        .groupBy("work_id")
        .agg(
            expr("max_by(listed, revision) FILTER (WHERE is_early) AS earlier"),
            expr("max_by(listed, revision) AS later"),
        )
        .selectExpr("work_id", f"inline(concat({added_expr}, {removed_expr}))")
    )
