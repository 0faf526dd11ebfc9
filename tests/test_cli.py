"""End-to-end CLI tests, from snapshot ingestion to reports."""

import uuid

import pytest

from bibliolake.cli import FAILED, SOME_REJECTED, main
from bibliolake.reports import REPORTS
from bibliolake.runtime.session import RECOMMENDED_SETTINGS
from tests.support.builders import authorship, data_file_path, write_files
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status: int = 0) -> str:
        assert main(list(map(str, args))) == status
        return capsys.readouterr().out

    yield run_command
    for key in RECOMMENDED_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture
def snapshot_dir(tmp_path) -> str:
    authorships = [authorship("A1", "I1"), authorship("A2")]
    works = [{"id": "W1", "publication_year": "n.d.", "authorships": authorships}]
    files = {data_file_path("works"): works, data_file_path("authors"): [{"id": "A1"}]}
    return write_files(tmp_path / "snapshot", files)


def test_export_check_load_dump_and_restore(spark, run, snapshot_dir, tmp_path):
    csv_dir = tmp_path / "csv"
    loaded_ns = f"a{uuid.uuid4().hex}"
    restored_ns = f"b{uuid.uuid4().hex}"
    assert data_file_path("authors") in run("scan", snapshot_dir)
    run("export-works", snapshot_dir, csv_dir)
    run("export-entities", snapshot_dir, csv_dir, "--entity", "authors")
    assert "n.d." in run("check-csv", csv_dir)

    options = ("--location", tmp_path / "a", "--table", "works", "--table", "authors")
    report = run("load", csv_dir, loaded_ns, *options, status=SOME_REJECTED)
    assert "bad_value in publication_year" in report
    run("dump", loaded_ns, tmp_path / "dump")
    run("restore", tmp_path / "dump", restored_ns, "--location", tmp_path / "b")
    assert collect_sorted_rows(spark.table(f"{restored_ns}.authors"), "id") == [("A1",)]
    assert "A1" in run("sql", restored_ns, "SELECT id FROM authors")


def test_archive_report_merge_and_follow(spark, run, snapshot_dir, tmp_path):
    archive_dir = tmp_path / "archive"
    pairs_dir = tmp_path / "pairs"
    run("archive", snapshot_dir, archive_dir)
    options = ("--parameters", '{"min_works": 1}', "--output", pairs_dir)
    run("report", "coauthor_pairs", archive_dir, *options)
    assert collect_sorted_rows(
        spark.read.parquet(str(pairs_dir)), "author_a", "author_b"
    ) == [("A1", "A2")]
    assert "1 works" in run("merge-works", archive_dir, tmp_path / "works")
    run("follow-archive", "authors", archive_dir, tmp_path / "live")
    assert spark.read.parquet(str(tmp_path / "live" / "authors")).count() == 1


def test_salvage_repair_back_up_and_nest_bucketed_tables(spark, run, tmp_path):
    files = {
        "works.csv.gz": ["h", "W1,,,,2020.0,,,,,,"],
        "works_mesh.csv.gz": ["h", "W9,,,,,"],
    }
    csv_dir = write_files(tmp_path / "csv", files)
    loaded_ns, repaired_ns, restored_ns = (f"n{uuid.uuid4().hex}" for _ in range(3))
    run(
        "load",
        csv_dir,
        loaded_ns,
        "--location",
        tmp_path / "a",
        "--buckets",
        2,
        status=SOME_REJECTED,
    )
    assert "works.csv.gz" in run("salvage", csv_dir, loaded_ns)
    assert "descriptor_ui" in run("find-keys", loaded_ns, "--table", "works_mesh")
    assert "orphan" in run(
        "repair", loaded_ns, repaired_ns, "--other-location", tmp_path / "b"
    )
    assert run("backup", repaired_ns, tmp_path / "backup") == "version 1\n"
    assert "works_mesh" in run("list-versions", tmp_path / "backup")
    assert "W1" not in run("diff-versions", tmp_path / "backup", 1, 1)
    run(
        "restore-version",
        tmp_path / "backup",
        1,
        restored_ns,
        "--location",
        tmp_path / "c",
    )
    assert (
        "INTO 2 BUCKETS"
        in spark.sql(f"SHOW CREATE TABLE {restored_ns}.works").first()[0]
    )
    run("nest", restored_ns, tmp_path / "nested")
    documents_df = spark.read.json(f"{tmp_path}/nested/data/works/*")
    assert collect_sorted_rows(documents_df, "id", "publication_year") == [("W1", 2020)]


def test_index_and_find(run, tmp_path):
    csv_dir = write_files(
        tmp_path / "csv", {"concepts_ancestors.csv.gz": ["h", "C1,C8", "C2,C9"]}
    )
    namespace = f"n{uuid.uuid4().hex}"
    run(
        "load",
        csv_dir,
        namespace,
        "--location",
        tmp_path / "a",
        "--table",
        "concepts_ancestors",
    )
    assert "concept_id" in run("index", namespace)
    output = run(
        "find", namespace, "concepts_ancestors", "concept_id", "C1", "C1", "C3"
    )
    assert output.count("C8") == 1 and "C9" not in output
    run("find", namespace, "concepts_ancestors", "mistyped", "C1", status=FAILED)


def test_missing_snapshot_prints_error_instead_of_traceback(run, tmp_path, capsys):
    assert main(["scan", str(tmp_path / "mistyped")]) == FAILED
    assert "bibliolake: no snapshot at" in capsys.readouterr().err


def test_list_reports_and_schema(run):
    assert len(run("list-reports").splitlines()) == len(REPORTS)
    assert run("schema", "postgresql").count(";\n") == 37
