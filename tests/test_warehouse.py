"""Tests for warehouse build, dump, restore and comparison. The malformed line is synthetic."""

import shutil

import numpy as np
import pytest

from bibliolake.definitions import load_definition
from bibliolake.operators.records import MalformedLineError
from bibliolake.plans import replay
from bibliolake.plans.backup import dump_warehouse, restore_warehouse
from bibliolake.plans.build import build_directly, build_through_csv
from bibliolake.sinks.warehouse import Warehouse
from tests.support.builders import authorship, data_file_path, write_files
from tests.support.compare import assert_matches_sql, collect_sorted_rows

RELATED_WORKS_FILES = {"works_related_works.csv.gz": ["h", "W1,W2", "W1,W2"]}


def make_full_record(text: str) -> dict:
    """Build a record that populates every table for any entity type."""
    location = {"source": {"id": text}, "is_oa": True}
    links = [{"id": text, "score": 1e-7}]
    return {
        **dict.fromkeys(
            ["id", "title", "display_name", "works_api_url", "cited_by_api_url"], text
        ),
        **dict.fromkeys(["primary_location", "best_oa_location"], location),
        **dict.fromkeys(["concepts", "ancestors", "related_concepts"], links),
        **dict.fromkeys(["associated_institutions", "mesh"], links),
        **dict.fromkeys(
            ["biblio", "ids", "open_access", "geo"], {"canonical": text, "mag": 2**40}
        ),
        **dict.fromkeys(
            ["referenced_works", "related_works", "issn", "alternate_titles"], [text]
        ),
        "locations": [location],
        "authorships": [authorship(text, text)],
        "counts_by_year": [{"year": 2020}],
        "updated_date": "2023-01-01T05:06:07.123456",
    }


def test_direct_build_resumes_from_failed_wave(spark, tmp_path, namespace):
    paths = [data_file_path("works", name=str(n)) for n in range(3)]
    files = {
        path: [{"id": f"W{n}", "publication_year": "n.d."}]
        for n, path in enumerate(paths)
    }
    snapshot_dir = write_files(tmp_path / "in", {**files, paths[2]: ["{bad"]})
    with pytest.raises(MalformedLineError):
        build_directly(spark, snapshot_dir, namespace, wave_bytes=1)
    files_before_resume = set((tmp_path / namespace / "works").iterdir())

    write_files(tmp_path / "in", files)
    problems_df = build_directly(spark, snapshot_dir, namespace, resume=True)
    assert files_before_resume < set((tmp_path / namespace / "works").iterdir())
    assert collect_sorted_rows(Warehouse(spark, namespace).table("works"), "id") == [
        ("W0",),
        ("W1",),
        ("W2",),
    ]
    assert collect_sorted_rows(problems_df) == [
        ("works", "publication_year", "bad_value", 3, 3, paths[0])
    ]


def test_compare_warehouses_finds_no_diff_for_identical_dirty_input(
    spark, odd_archive, tmp_path
):
    archive_dir = shutil.copytree(odd_archive, tmp_path / "archive")
    shutil.copy(
        archive_dir / "csv_records.parquet", archive_dir / "migrated_records.parquet"
    )
    assert replay.compare_warehouses(spark, str(archive_dir)).isEmpty()


def test_compare_warehouses_reports_rows_added_and_removed_by_dirty_migration(
    spark, odd_archive
):
    changes_df = replay.compare_warehouses(spark, odd_archive).selectExpr(
        "table_name", "entity_id", "row_text", "n_migrated - n_original AS n_added"
    )
    assert_matches_sql(
        changes_df, odd_archive, load_definition("backup_version_changes")
    )
