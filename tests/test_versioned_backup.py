"""Tests for versioned warehouse backups. File loss and corruption are simulated."""

import shutil
from collections import Counter
from unittest.mock import Mock

import pytest

from bibliolake.definitions import load_definition
from bibliolake.plans import replay
from bibliolake.plans.versioned_backup import (
    back_up_warehouse,
    list_versions,
    restore_version,
    diff_versions,
)
from bibliolake.runtime.frames import create_literal_df
from bibliolake.runtime.journal import Journal
from bibliolake.sinks.warehouse import Warehouse
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
)
from tests.support.scale import count_node_output_rows

RELATED_WORKS_TABLE = "works_related_works"
MANY_LINK_ROWS = [(f"W{n}", f"W{n * n}") for n in range(20_000)]


@pytest.fixture
def back_up(spark, tmp_path, namespace):
    """Overwrite the table with the given rows, back it up and return (is_changed, n_written)."""
    warehouse = Warehouse(spark, namespace).create_tables(
        [RELATED_WORKS_TABLE, "works_ids"]
    )

    def run(rows, **options):
        warehouse.replace(
            RELATED_WORKS_TABLE, create_literal_df(spark, rows, "a string, b string")
        )
        version = back_up_warehouse(
            spark, namespace, str(tmp_path / "backup"), **options
        )
        versions_df = list_versions(spark, str(tmp_path / "backup"))
        version_row = versions_df.where(
            f"version = {version} AND table_name = '{RELATED_WORKS_TABLE}'"
        ).first()
        return version_row.is_changed, version_row.n_written

    return run


@pytest.fixture
def restored(spark, tmp_path, namespace, new_namespace):
    def run(version, backup_dir="backup"):
        restore_version(
            spark,
            str(tmp_path / backup_dir),
            version,
            target_namespace := new_namespace(),
        )
        tables = Warehouse(spark, target_namespace).tables()
        assert (
            tables["works_ids"].schema
            == Warehouse(spark, namespace).table("works_ids").schema
        )
        return sorted(map(tuple, tables[RELATED_WORKS_TABLE].collect()), key=str)

    return run


def test_writes_only_changed_buckets_and_restores_every_version(back_up, restored):
    states = [
        MANY_LINK_ROWS,
        MANY_LINK_ROWS[::-1],
        [*MANY_LINK_ROWS[1:], MANY_LINK_ROWS[7], ("new", None)],
        MANY_LINK_ROWS[2:],
        [],
    ]
    (_, n_initial), reordered_result, (is_changed, n_written), _, empty_result = map(
        back_up, states
    )
    assert (n_initial, reordered_result, empty_result) == (
        len(MANY_LINK_ROWS),
        (False, 0),
        (True, 0),
    )
    assert is_changed and 2 <= n_written < len(MANY_LINK_ROWS) / 100
    for version, rows in enumerate(states, 1):
        assert restored(version) == sorted(rows, key=str)


def test_detects_swapped_values_and_duplicate_row_pairs_as_changes(back_up):
    states = [
        [("a", None)],
        [(None, "a")],
        [(None, "a")] * 3,
        [("", "a")] * 3,
        [("a", "")] * 3,
    ]
    assert list(map(back_up, states)) == [(True, len(rows)) for rows in states]


def test_table_is_rebucketed_when_it_outgrows_bucket_count(back_up, restored):
    back_up(MANY_LINK_ROWS[:5])
    assert back_up(MANY_LINK_ROWS) == (True, len(MANY_LINK_ROWS))
    assert (
        back_up(MANY_LINK_ROWS[1:])[1] < 100
        and len(restored(3)) == len(MANY_LINK_ROWS) - 1
    )


def test_interrupted_backup_preserves_versions_and_missing_files_are_detected(
    tmp_path, monkeypatch, back_up, restored
):
    back_up(MANY_LINK_ROWS[:500])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Journal, "record", Mock(side_effect=OSError("stopped")))
        back_up(MANY_LINK_ROWS[:9])
    with pytest.raises(ValueError, match="no version 2"):
        restored(2)
    back_up(MANY_LINK_ROWS[1:500])
    assert back_up(MANY_LINK_ROWS[1:500], full=True) == (False, 499)
    assert (len(restored(1)), len(restored(2))) == (500, 499)

    def ignore_first_version_data(directory, names):
        return names if "version=1/tables/" in directory else []

    shutil.copytree(
        tmp_path / "backup", tmp_path / "lossy", ignore=ignore_first_version_data
    )
    with pytest.raises(OSError, match="damaged backup"):
        restored(2, "lossy")
    assert len(restored(3, "lossy")) == 499


def test_diff_returns_changes_between_any_two_versions(spark, tmp_path, back_up):
    states = [
        MANY_LINK_ROWS[:5],
        MANY_LINK_ROWS[2:900],
        [*MANY_LINK_ROWS[3:900], MANY_LINK_ROWS[7], MANY_LINK_ROWS[7], ("new", None)],
        [],
    ]
    for rows in states:
        back_up(rows)
    for from_version, to_version in [
        (1, 2),
        (2, 3),
        (3, 2),
        (3, 1),
        (3, 4),
        (3, 3),
        (4, 4),
    ]:
        count_deltas = Counter(states[to_version - 1])
        count_deltas.subtract(states[from_version - 1])
        expected = [
            (RELATED_WORKS_TABLE, a, f"{a},{b or ''}", n)
            for (a, b), n in count_deltas.items()
            if n
        ]
        assert_rows_equal(
            diff_versions(spark, str(tmp_path / "backup"), from_version, to_version),
            expected,
        )
    with pytest.raises(ValueError, match="no version 5"):
        diff_versions(spark, str(tmp_path / "backup"), 4, 5)


def test_diff_compares_only_rows_in_changed_buckets(spark, tmp_path, back_up):
    back_up(MANY_LINK_ROWS)
    back_up(MANY_LINK_ROWS[1:], full=True)
    changes_df = diff_versions(spark, str(tmp_path / "backup"), 1, 2)
    assert collect_sorted_rows(changes_df) == [(RELATED_WORKS_TABLE, "W0", "W0,W0", -1)]
    assert (
        0
        < count_node_output_rows(changes_df, "BroadcastHashJoin")
        < len(MANY_LINK_ROWS) / 100
    )


def test_restores_two_full_exports(spark, tiny_archive):
    versions_df = replay.backup_warehouse_versions(spark, tiny_archive)
    assert_matches_sql(
        versions_df.drop("n_written"),
        tiny_archive,
        load_definition("restored_versions"),
    )
    write_count_check = (
        "if(version = 1, n_written = n_rows, is_changed OR n_written = 0)"
    )
    assert set(collect_sorted_rows(versions_df, write_count_check)) == {(True,)}
