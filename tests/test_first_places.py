"""Tests for keep-first deduplication across waves and restarts. The corrupt files are synthetic."""

import random
from unittest.mock import Mock

import pytest

from bibliolake.model.entities import SOURCES
from bibliolake.operators import first_places
from bibliolake.operators.first_places import get_first_unseen_records
from bibliolake.plans.export import export_entities
from bibliolake.runtime import scratch
from bibliolake.runtime.drafts import StagedCommits
from bibliolake.runtime.frames import create_literal_df
from tests.support.builders import data_file_path, read_csv_rows, write_files
from tests.support.compare import assert_rows_equal
from tests.support.scale import list_exchanges


@pytest.mark.usefixtures("shuffled_joins")
@pytest.mark.parametrize("max_words", [1 << 21, 0])
def test_keeps_first_occurrence_without_shuffle_when_broadcastable(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(first_places, "MAX_BROADCAST_WORDS", max_words)
    rng = random.Random(0)
    ids = [None, "", " ", "seen", *["hot"] * 150, *map(str, range(300))]
    rows = [(shard, n, rng.choice(ids)) for shard in (0, 1, 2) for n in range(-70, 200)]
    records_df = create_literal_df(
        spark, reversed(rows), "shard int, line_no bigint, id string"
    )
    deduplicated_df = get_first_unseen_records(
        records_df, create_literal_df(spark, [("seen",)], "id string")
    )
    expected_by_id = {
        row[2]: row for row in reversed(rows) if row[2] not in (None, "", "seen")
    }
    assert_rows_equal(deduplicated_df, expected_by_id.values())
    assert list_exchanges(deduplicated_df) == (
        ["BroadcastExchange"] if max_words else ["Exchange"] * 2
    )


def test_keeps_first_record_across_restarts(spark, tmp_path, monkeypatch):
    def make_source(source_id, year):
        return {
            "id": source_id,
            "display_name": str(year),
            "counts_by_year": [{"year": year}],
        }

    def run_export(**options):
        export_entities(
            spark, snapshot_dir, str(csv_dir), entities=[SOURCES], **options
        )
        return {
            path: path.read_bytes() for path in csv_dir.rglob("*") if path.is_file()
        }

    monkeypatch.setattr(scratch, "CACHE_BYTES_PER_CORE", 0)
    files = {
        data_file_path("sources", name=str(n)): [
            make_source(source_id, n) for source_id in ids
        ]
        for n, ids in enumerate(["aab", "bc", "cad", "dAe"])
    }
    snapshot_dir = write_files(tmp_path / "snapshot", files)
    csv_dir = tmp_path / "csv"
    partial_output = run_export(stop_after=2, wave_bytes=1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StagedCommits, "commit", Mock(side_effect=OSError("stopped")))
        run_export(resume=True, wave_bytes=1)
    assert list(csv_dir.glob("_waves/**/*.csv.gz"))
    for path in [tmp_path / "snapshot" / name for name in files][:2]:
        path.write_bytes(b"?" * path.stat().st_size)

    full_output = run_export(resume=True)
    expected = [["A", "3"], ["a", "0"], ["b", "0"], ["c", "1"], ["d", "2"], ["e", "3"]]
    assert [[row[0], row[3]] for row in read_csv_rows(csv_dir / "sources")] == expected
    assert [
        row[:2] for row in read_csv_rows(csv_dir / "sources_counts_by_year")
    ] == expected
    assert partial_output.items() < full_output.items() and not list(
        csv_dir.glob("_waves/**/*.csv.gz")
    )
    assert run_export(resume=True) == full_output
