"""Tests for scratch space, journals and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from bibliolake.runtime.journal import Journal
from bibliolake.runtime.parallel import map_concurrently
from bibliolake.runtime.scratch import (
    get_scratch_root,
    stage_with_count,
    create_temp_dir,
)
from bibliolake.runtime.waves import split_into_waves


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_scratch_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_cluster_session({}))


@pytest.mark.parametrize("n_rows", [0, 5])
def test_staged_result_is_written_under_scratch_root(spark, n_rows):
    staged_df, row_count = stage_with_count(
        spark.range(9).where(f"id < {n_rows}").distinct()
    )
    assert staged_df.count() == row_count == n_rows
    assert all(
        urlsplit(get_scratch_root(spark)).path in file
        for file in staged_df.inputFiles()
    )


def test_temp_dir_is_deleted_on_context_exit(spark):
    with create_temp_dir(spark, "test") as temp_dir:
        path = Path(urlsplit(temp_dir).path)
        (path / "file").write_text("text")
    assert path.parent.exists() and not path.exists()


def test_journal_entry_cannot_be_overwritten(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.latest() is None
    journal.append({"name": "Zoë"})
    with pytest.raises(FileExistsError):
        journal.record(0, {})
    assert journal.entries() == [{"name": "Zoë"}]


def test_waves_preserve_order_and_split_at_size_threshold(spark):
    files = [SimpleNamespace(size=size) for size in (0, 4, 6, 25, 3)]
    waves = split_into_waves(spark, files, wave_bytes=10)
    assert [[file.size for file in wave] for wave in waves] == [[0, 4, 6], [25], [3]]
    assert split_into_waves(spark, []) == []


def test_action_failure_is_raised_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda number: results.append(1 / number), range(20))
    assert len(results) == 19
