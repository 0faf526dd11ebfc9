"""Tests for merging newer snapshot partitions into stored tables."""

import pytest

from bibliolake.model.entities import AUTHORS, WORKS
from bibliolake.runtime.frames import create_literal_df
from bibliolake.runtime.journal import Journal
from bibliolake.sinks import versioned
from bibliolake.sinks.versioned import TableChange, VersionedTables
from bibliolake.sources.archive import Archive
from bibliolake.updates.authors import YearlyCountsStore
from bibliolake.updates.works import WorksStore
from tests.support.builders import data_file_path, write_archive
from tests.support.compare import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def folder_of(spark, tmp_path):
    def make_lines_df(entity, day: str, *records):
        files = {data_file_path(entity.name, day): records}
        return Archive(spark, write_archive(tmp_path / day, files)).lines(entity)

    return make_lines_df


def work(work_id: str, updated_date: str | None, *references: str) -> dict:
    return {
        "id": work_id,
        "updated_date": updated_date,
        "title": updated_date,
        "referenced_works": references,
    }


@pytest.mark.parametrize("rewrites", [(True, False), (False, False), (False, True)])
def test_merge_replaces_all_rows_of_updated_work(spark, tmp_path, folder_of, rewrites):
    store = WorksStore(spark, str(tmp_path / "store"))
    initial_works = [
        work(work_id, "2023-01-05", "old") for work_id in ("emptied", "stale", "twice")
    ]
    assert store.merge(folder_of(WORKS, "2023-01-09", *initial_works)) == 3

    updates = [
        work("emptied", "2023-02-01"),
        work("stale", None, "x"),
        work("twice", "2023-02-01"),
    ]
    assert store.merge(folder_of(WORKS, "2023-02-09", *updates), rewrites[0]) == 2
    last_batch_df = folder_of(
        WORKS, "2023-03-09", work("twice", "2023-02-01", "y", "y"), work("new", None)
    )
    assert store.merge(last_batch_df, rewrites[1]) == 2

    files_before = set((tmp_path / "store").rglob("*"))
    reopened_store = WorksStore(spark, str(tmp_path / "store"))
    assert reopened_store.merge(last_batch_df) == 0
    assert set((tmp_path / "store").rglob("*")) == files_before
    assert collect_sorted_rows(reopened_store.table("works"), "id", "title") == [
        ("emptied", "2023-02-01"),
        ("new", None),
        ("stale", "2023-01-05"),
        ("twice", "2023-02-01"),
    ]
    references = collect_sorted_rows(reopened_store.table("works_referenced_works"))
    assert references == [("stale", "old"), ("twice", "y"), ("twice", "y")]


def test_tables_are_rewritten_only_when_many_works_are_superseded(
    spark, tmp_path, folder_of
):
    def merge_and_count_written_rows(day, n_works):
        store.merge(
            folder_of(WORKS, day, *(work(f"W{n}", day, day) for n in range(n_works)))
        )
        step_dir = (
            tmp_path / "store" / "works_referenced_works" / f"step={store.last_merge}"
        )
        assert store.table("works_referenced_works").count() == 20
        return spark.read.parquet(str(step_dir)).count()

    store = WorksStore(spark, str(tmp_path / "store"))
    merges = {"2023-01-09": 20, "2023-02-09": 1, "2023-03-09": 6}
    assert [merge_and_count_written_rows(*merge) for merge in merges.items()] == [
        20,
        1,
        20,
    ]


def test_merge_preserves_years_missing_from_newer_records(spark, tmp_path, folder_of):
    def make_author(updated_date: str, *counts):
        counts_by_year = [
            {"year": year, "works_count": count} for year, count in counts
        ]
        return {
            "id": "A1",
            "updated_date": updated_date,
            "counts_by_year": counts_by_year,
        }

    store = YearlyCountsStore(spark, str(tmp_path / "store"))
    store.merge(
        folder_of(
            AUTHORS, "2023-01-09", make_author("2023-01-05", (2012, 1), (2013, 2))
        )
    )
    newer_record = make_author("2023-02-01", (2013, None), (2014, 3), (2014, 4))
    updates_df = folder_of(
        AUTHORS, "2023-02-09", newer_record, make_author("2022-12-01", (2012, 9))
    )
    for _attempt in range(2):
        store.merge(updates_df)
        counts = collect_sorted_rows(store.counts(), "year", "works_count")
        assert counts == [(2012, 1), (2013, None), (2014, 4)]


def test_upserts_are_compacted_periodically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_UPSERT_STEPS", 3)
    tables = VersionedTables(spark, str(tmp_path))
    expected = {}
    for step in range(5):
        updates = {None: step, f"key {step}": step}
        updates_df = create_literal_df(spark, updates.items(), "key string, value int")
        tables.commit({"table": tables.upsert("table", ["key"], updates_df)})
        expected |= updates
        assert_rows_equal(
            tables.current("table", ["key"]).drop("step"), expected.items()
        )
    assert tables.first_step("table") == 3


def test_uncommitted_step_is_invisible_and_overwritten_by_next_commit(
    spark, tmp_path, monkeypatch
):
    def commit(value):
        VersionedTables(spark, str(tmp_path)).commit(
            {"t": TableChange(spark.range(value, value + 1))}
        )

    def fail_journal_write(*_args):
        raise OSError("stopped")

    commit(1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Journal, "record", fail_journal_write)
        commit(2)
    assert collect_sorted_rows(VersionedTables(spark, str(tmp_path)).rows("t")) == [
        (1, 0)
    ]
    commit(3)
    assert collect_sorted_rows(VersionedTables(spark, str(tmp_path)).rows("t")) == [
        (1, 0),
        (3, 1),
    ]
