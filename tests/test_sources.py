"""Tests for listing and reading snapshot and CSV files. Malformed lines are synthetic."""

import csv
import io
import random
from datetime import date

import pytest

from bibliolake.model.entities import AUTHORS, ENTITIES, WORKS
from bibliolake.operators.csv_records import lines_to_records
from bibliolake.plans.archiving import archive_snapshot, unpack_snapshot
from bibliolake.runtime.frames import create_literal_df
from bibliolake.runtime.storage import Storage
from bibliolake.runtime.task_files import assign_balanced_tasks
from bibliolake.sinks.text_files import write_text_files
from bibliolake.sources import text_files
from bibliolake.sources.archive import Archive
from bibliolake.sources.csv_folder import list_csv_units, read_csv_records
from bibliolake.sources.snapshot import (
    list_snapshot_files,
    renumber_lines,
    read_snapshot,
)
from tests.support.builders import data_file_path, write_files
from tests.support.catalogue import EDGE_CASE_STRINGS
from tests.support.compare import assert_rows_equal, collect_sorted_rows


def read_numbered_lines(spark, snapshot_dir):
    files = list_snapshot_files(spark, snapshot_dir, WORKS)
    lines_df = read_snapshot(spark, files)
    return renumber_lines(lines_df, lines_df, len(files)).select(
        "file_path", "line_no", "line"
    )


def expected_lines(files):
    return [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def test_lists_only_gzip_files_one_level_below_entity_dir(spark, tmp_path):
    expected_paths = [
        "data/works/a-b/Z.gz",
        "data/works/a/10.gz",
        "data/works/a/9.gz",
        data_file_path("works"),
    ]
    ignored_names = [
        "manifest",
        "top.gz",
        "a/x.gz.tmp",
        "a/deep/x.gz",
        "a/.hidden.gz",
        "a/dir.gz/x.gz",
    ]
    names = [
        *reversed(expected_paths),
        *(f"data/works/{name}" for name in ignored_names),
        "data/works_old/a/x.gz",
    ]
    snapshot_dir = write_files(tmp_path, {name: [name] for name in names})

    files = list_snapshot_files(spark, snapshot_dir, WORKS)
    assert [(file.shard, file.file_path) for file in files] == list(
        enumerate(expected_paths)
    )
    assert [file.folder_date for file in files] == [None, None, None, date(2023, 1, 1)]
    assert_rows_equal(
        read_snapshot(spark, files).select("shard", "line"), enumerate(expected_paths)
    )
    assert list_snapshot_files(spark, snapshot_dir, WORKS, file_cap=2) == files[:2]
    assert list_snapshot_files(spark, snapshot_dir, AUTHORS) == []


def test_missing_snapshot_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_snapshot_files(spark, str(tmp_path / "mistyped"), WORKS)


def test_reads_paths_with_underscores_spaces_escapes_and_glob_characters(
    spark, tmp_path
):
    names = ["a b+c", "100%25", "[x]{y,z}*?", "it's#1", "${x}", "_part_1"]
    files = {f"data/works/{name}/{name}.gz": [name, "", "third"] for name in names}
    files |= {"data/works/a/_x.gz": ["file"], "data/works/_a/x.gz": ["folder"]}
    snapshot_dir = write_files(tmp_path / "snap [1] %20", files)
    assert_rows_equal(read_numbered_lines(spark, snapshot_dir), expected_lines(files))


def test_underscore_prefixed_paths_are_copied_on_executors(
    spark, tmp_path, monkeypatch
):
    def fail_on_driver_copy(_storage, source, _target):
        raise AssertionError(f"{source} was copied outside of a task")

    monkeypatch.setattr(Storage, "copy_in", fail_on_driver_copy)
    files = {f"data/works/a/_{n} 100%25#?.gz": [str(n), "", "third"] for n in range(20)}
    files |= {"data/works/_a/x.gz": ["folder"], "data/works/a/x.gz": ["plain"]}
    assert_rows_equal(
        read_numbered_lines(spark, write_files(tmp_path, files)), expected_lines(files)
    )


def test_reads_underscore_prefixed_paths_from_hadoop_only_filesystem(spark, tmp_path):
    files = {"data/works/a/_x.gz": ["file"], "data/works/_a/x.gz": ["folder"]}
    write_files(tmp_path, files)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    mount_key = "fs.viewfs.mounttable.lake.link./snapshot"
    hadoop_conf.set(mount_key, tmp_path.as_uri())
    try:
        assert_rows_equal(
            read_numbered_lines(spark, "viewfs://lake/snapshot"), expected_lines(files)
        )
    finally:
        hadoop_conf.unset(mount_key)


def test_oversized_file_is_repartitioned_and_preserves_line_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "OVERSIZED_BYTES", 100)
    monkeypatch.setattr(text_files, "FILES_PER_SCAN", 2)
    files = {data_file_path("works", name=str(n)): ["short"] for n in range(3)}
    files[data_file_path("works", name="big")] = [str(n * n) for n in range(3000)]
    snapshot_dir = write_files(tmp_path, files)

    assert_rows_equal(read_numbered_lines(spark, snapshot_dir), expected_lines(files))
    lines_df = read_snapshot(spark, list_snapshot_files(spark, snapshot_dir, WORKS))
    partitions_df = (
        lines_df.selectExpr("shard", "spark_partition_id()")
        .where("shard = 3")
        .distinct()
    )
    assert partitions_df.count() > 1 or spark.sparkContext.defaultParallelism <= 2


def test_unpack_and_archive_round_trip(spark, odd_archive, tmp_path):
    unpack_snapshot(spark, odd_archive, str(tmp_path / "snapshot"))
    archive_snapshot(spark, str(tmp_path / "snapshot"), str(tmp_path / "again"))
    original_df = Archive(spark, odd_archive).mixed_lines(ENTITIES.values())
    round_trip_df = Archive(spark, str(tmp_path / "again")).mixed_lines(
        ENTITIES.values()
    )
    assert_rows_equal(round_trip_df, original_df.collect())


def test_unpack_rejects_overwrites_and_path_traversal(spark, tmp_path):
    def unpack(path):
        schema = "file_path string, line_no int, line string"
        write_text_files(
            create_literal_df(spark, [(path, 1, "new")], schema), str(tmp_path)
        )

    (tmp_path / "notes").write_text("old")
    with pytest.raises(FileExistsError):
        unpack("notes")
    with pytest.raises(ValueError, match="plain path"):
        unpack("../outside")
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("notes", "old")
    ]


def test_lists_csv_units_in_flat_and_nested_layouts(spark, tmp_path):
    names = ["works_3.csv.gz", "funders.csv.gz", "notes.txt", "other/x.csv.gz"]
    names += ["authors/a.csv.gz", "authors/b.csv.gz", "works/shard=0/a.csv.gz"]
    units = list_csv_units(
        spark, write_files(tmp_path, dict.fromkeys(names, ["header"]))
    )
    assert [(unit.name, unit.table, len(unit.files)) for unit in units] == [
        ("authors", "authors", 2),
        ("funders.csv.gz", None, 1),
        ("works/shard=0", "works", 1),
        ("works_3.csv.gz", "works", 1),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_are_reassembled_across_batches(spark, tmp_path, line_end):
    rng = random.Random(0)

    def make_random_record() -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            rng.choices([*EDGE_CASE_STRINGS, "\n\n\n\n\n"], k=3)
        )
        return buffer.getvalue().removesuffix("\r\n")

    files = {
        f"works_{n:02}.csv.gz": [make_random_record() for _ in range(n * 30)]
        for n in range(20)
    }
    files["works_20.csv.gz"] = [make_random_record() for _ in range(12_000)]
    units = list_csv_units(spark, write_files(tmp_path, files, line_end))
    records = collect_sorted_rows(
        read_csv_records(spark, units), "unit_no", "record_no", "csv_text"
    )
    actual = [
        (units[unit_no].name, record_no, text) for unit_no, record_no, text in records
    ]
    assert sorted(actual) == expected_lines(files)


def test_unterminated_quote_ends_at_file_boundary(spark):
    lines = [(0, 0, "header"), (0, 0, '"open'), (0, 0, "more"), (1, 0, "next")]
    lines = create_literal_df(spark, lines, "file int, line_no bigint, line string")
    lines = lines.selectExpr("*", "false AS header_is_open").coalesce(1)
    records_df = lines_to_records(lines, ["file"]).drop("header_is_open")
    assert collect_sorted_rows(records_df) == [
        (0, 1, "header"),
        (0, 2, '"open\nmore'),
        (1, 1, "next"),
    ]


def test_record_spanning_many_batches_is_not_split(spark):
    def collect_record_lengths(*quote_line_numbers):
        line_expr = f"""if(id IN ({", ".join(map(str, quote_line_numbers))}), '"', 'x') AS line"""
        file_exprs = "0 AS file", "false AS header_is_open"
        lines_df = spark.range(0, 50_000, 1, 1).selectExpr(
            *file_exprs, "id AS line_no", line_expr
        )
        return collect_sorted_rows(
            lines_to_records(lines_df, ["file"]), "line_no", "length(line)"
        )

    assert collect_record_lengths(1) == [(1, 1), (2, 99_997)]
    assert collect_record_lengths(1, 49_998) == [(1, 1), (2, 99_995), (3, 1)]


def test_large_file_is_assigned_a_dedicated_task():
    tasks = assign_balanced_tasks([3, 100, 5, 4, 2, 60], 3)
    assert tasks.count(tasks[1]) == tasks.count(tasks[5]) == 1
