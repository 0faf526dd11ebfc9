"""Tests for flattening snapshot files into CSV. The malformed lines are synthetic."""

import gzip
import shutil
from dataclasses import replace
from unittest.mock import Mock

import pytest

from bibliolake.definitions import load_definition
from bibliolake.model.entities import AUTHORS, ENTITIES, INSTITUTIONS, SOURCES, WORKS
from bibliolake.model.layouts import LAYOUTS
from bibliolake.operators.records import MalformedLineError
from bibliolake.plans import export, replay
from bibliolake.plans.export import (
    export_entities,
    export_flat_csv,
    export_works,
    list_completed_shards,
)
from bibliolake.quality.inventory import csv_unit_inventory
from bibliolake.quality.records import UnknownFieldError
from bibliolake.runtime.storage import Storage
from bibliolake.sinks.flat_csv import UnexpectedFilesError
from bibliolake.sources.csv_folder import list_csv_units
from bibliolake.sources.manifest import ExportManifest, verify_export
from tests.support.builders import (
    data_file_path,
    read_csv_parts,
    read_csv_rows,
    write_files,
)
from tests.support.catalogue import EDGE_CASE_STRINGS
from tests.support.compare import assert_rows_equal, collect_sorted_rows, run_duckdb_sql
from tests.support.scale import count_jobs, count_node_output_rows


def write_works_snapshot(folder, n_files: int) -> str:
    def make_work(number):
        return {"id": f"W{number}", "referenced_works": ["a", "b"]}

    return write_files(
        folder,
        {data_file_path("works", name=str(n)): [make_work(n)] for n in range(n_files)},
    )


def read_work_ids(csv_dir) -> list[str]:
    return [row[0] for row in read_csv_rows(csv_dir / "works")]


def test_writes_header_for_every_table_and_shard_and_preserves_text(spark, tmp_path):
    works = [
        {"id": "W", "title": text, "publication_year": "n.d."}
        for text in EDGE_CASE_STRINGS
    ]
    files = {
        data_file_path("works", name="a"): works,
        data_file_path("works", name="b"): [],
    }
    csv_dir = tmp_path / "csv"
    export_works(spark, write_files(tmp_path / "snapshot", files), str(csv_dir))

    for layout in WORKS.layouts:
        assert read_csv_parts(csv_dir / layout.name / "shard=0")[0][0] == layout.header
        assert read_csv_parts(csv_dir / layout.name / "shard=1") == [[layout.header]]
    written = [(row[2], row[4]) for row in read_csv_rows(csv_dir / "works")]
    assert written == [(text, "n.d.") for text in sorted(EDGE_CASE_STRINGS)]


def test_rerun_overwrites_all_previous_output(spark, tmp_path):
    csv_dir = tmp_path / "csv"
    for n_files in (2, 1, 0):
        export_works(
            spark, write_works_snapshot(tmp_path / str(n_files), n_files), str(csv_dir)
        )
        assert read_work_ids(csv_dir) == [f"W{n}" for n in range(n_files)]
        assert len(list_completed_shards(spark, str(csv_dir))) == n_files


def test_malformed_line_fails_job_or_is_quarantined(spark, tmp_path):
    csv_dir = tmp_path / "csv"
    export_works(spark, write_works_snapshot(tmp_path / "good", 1), str(csv_dir))
    path = data_file_path("works")
    snapshot_dir = write_files(
        tmp_path / "bad", {path: [{"id": "W7"}, "", '{"id": "W8']}
    )

    with pytest.raises(MalformedLineError, match=f"{path}, line 3: not_json"):
        export_works(spark, snapshot_dir, str(csv_dir))
    assert read_work_ids(csv_dir) == ["W0"]

    export_works(spark, snapshot_dir, str(csv_dir), quarantine=True)
    quarantine_df = spark.read.parquet(str(csv_dir / "_quarantine" / "works"))
    assert read_work_ids(csv_dir) == ["W7"]
    assert collect_sorted_rows(quarantine_df, "file_path", "line_no", "line") == [
        (path, 3, '{"id": "W8')
    ]


def test_resume_skips_completed_shards_and_reprocesses_the_rest(
    spark, tmp_path, monkeypatch
):
    snapshot_dir = write_works_snapshot(tmp_path / "snapshot", 3)
    csv_dir = tmp_path / "csv"
    original_write = export.write_csv_shards

    def fail_one_table_in_second_wave(df, folder, keep_other_shards):
        if keep_other_shards and folder.endswith("works_referenced_works"):
            raise OSError("lost")
        original_write(df, folder, keep_other_shards)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(export, "write_csv_shards", fail_one_table_in_second_wave)
        export_works(spark, snapshot_dir, str(csv_dir), wave_bytes=1)
    assert read_work_ids(csv_dir) == ["W0", "W1"]
    first_shard_files = set(csv_dir.glob("*/shard=0/*"))
    processed_input = tmp_path / "snapshot" / data_file_path("works", name="0")
    processed_input.write_bytes(b"?" * processed_input.stat().st_size)

    completed_shards = export_works(spark, snapshot_dir, str(csv_dir), resume=True)
    assert [(shard.shard, shard.run) for shard in completed_shards] == [
        (0, 1),
        (1, 2),
        (2, 2),
    ]
    assert set(csv_dir.glob("*/shard=0/*")) == first_shard_files
    assert read_work_ids(csv_dir) == ["W0", "W1", "W2"]
    assert len(read_csv_rows(csv_dir / "works_referenced_works")) == 6

    output_paths = set(csv_dir.rglob("*"))
    assert (
        export_works(spark, snapshot_dir, str(csv_dir), resume=True) == completed_shards
    )
    assert set(csv_dir.rglob("*")) == output_paths

    write_files(tmp_path / "snapshot", {data_file_path("works", name="00"): []})
    with pytest.raises(ValueError, match="no longer shard 1"):
        export_works(spark, snapshot_dir, str(csv_dir), resume=True)


def test_files_beyond_the_cap_are_not_read(spark, tmp_path):
    files = {
        data_file_path("sources", name=str(n)): [{"id": f"S{n}"}, {"id": "S0"}]
        for n in range(3)
    }
    snapshot_dir = write_files(tmp_path / "snapshot", files)
    csv_dir = tmp_path / "csv"
    export_entities(spark, snapshot_dir, str(csv_dir))
    assert [row[0] for row in read_csv_rows(csv_dir / "sources")] == ["S0", "S1", "S2"]
    assert read_csv_parts(csv_dir / "concepts") == [[LAYOUTS["concepts"].header]]

    (tmp_path / "snapshot" / data_file_path("sources", name="2")).write_bytes(
        b"not gzip"
    )
    export_entities(spark, snapshot_dir, str(csv_dir), file_cap=2, entities=[SOURCES])
    assert [row[0] for row in read_csv_rows(csv_dir / "sources")] == ["S0", "S1"]


def test_accepts_configured_key_alias(spark, tmp_path):
    files = {
        data_file_path("institutions"): [{"id": "I1", "display_name_acronyms": ["X"]}]
    }
    snapshot_dir = write_files(tmp_path / "snapshot", files)
    csv_dir = tmp_path / "csv"
    aliased_entity = replace(
        INSTITUTIONS, former_keys={"display_name_acroynyms": "display_name_acronyms"}
    )
    column_index = LAYOUTS["institutions"].header.index("display_name_acroynyms")
    for entity, expected in ((INSTITUTIONS, "null"), (aliased_entity, '["X"]')):
        export_entities(spark, snapshot_dir, str(csv_dir), entities=[entity])
        assert read_csv_rows(csv_dir / "institutions")[0][column_index] == expected


def test_unknown_keys_are_reported_or_fail_the_job(spark, tmp_path):
    files = {
        data_file_path("authors"): [{"id": "A1", "ids": {"orcid": "o", "new_key": 1}}]
    }
    snapshot_dir = write_files(tmp_path / "snapshot", files)
    csv_dir = tmp_path / "csv"
    export_entities(spark, snapshot_dir, str(csv_dir), entities=[AUTHORS])
    report_df = spark.read.parquet(str(csv_dir / "_unknown_fields" / "authors"))
    assert collect_sorted_rows(report_df) == [("authors_ids", "new_key", 1, 1)]
    assert read_csv_rows(csv_dir / "authors_ids") == [["A1", "", "o", "", "", "", ""]]

    with pytest.raises(UnknownFieldError, match="new_key"):
        export_entities(spark, snapshot_dir, str(csv_dir), strict_fields=True)


def test_job_count_does_not_grow_with_empty_shards(spark, tmp_path):
    def count_export_jobs(n_files):
        snapshot_dir = write_works_snapshot(tmp_path / str(n_files), n_files)
        return count_jobs(
            spark, lambda: export_works(spark, snapshot_dir, f"{snapshot_dir}/csv")
        )

    assert 12 < count_export_jobs(5) == count_export_jobs(50)


def test_preserves_source_number_formatting(spark, tmp_path):
    numbers = ["1.10", "1e3", "12345678.5", "0.0001", "-0", "2.5", "12", "1.0E+2"]
    lines = [
        f'{{"id": {n}, "title": "a \\"id\\": {n}, b", "biblio": {{"volume" : {n} }},'
        f' "concepts": [{{"id": "C", "score":{n}}}], "related_works": ["x", null, 7, {n}]}}'
        for n in numbers
    ]
    export_works(
        spark,
        write_files(tmp_path / "in", {data_file_path("works"): lines}),
        str(tmp_path),
    )
    numbers.sort()
    assert [row[2] for row in read_csv_rows(tmp_path / "works")] == [
        f'a "id": {n}, b' for n in numbers
    ]
    assert read_csv_rows(tmp_path / "works_biblio") == [
        [n, n, "", "", ""] for n in numbers
    ]
    assert read_csv_rows(tmp_path / "works_concepts") == [[n, "C", n] for n in numbers]
    expected_related = sorted(
        [n, related_id] for n in numbers for related_id in ("x", "7", n)
    )
    assert read_csv_rows(tmp_path / "works_related_works") == expected_related


def test_authors_export_resumes_partially_published_wave(spark, tmp_path, monkeypatch):
    files = {
        data_file_path("authors", name=str(n)): [{"id": n, "ids": {"mag": n}}]
        for n in range(3)
    }
    snapshot_dir = write_files(tmp_path / "snapshot", files)
    csv_dir = tmp_path / "csv"
    options = {"entities": [AUTHORS], "wave_bytes": 1}
    original_publish = Storage.publish

    def fail_for_one_table(storage, staging_path, target):
        if "/authors_ids/" in target:
            raise OSError("lost")
        original_publish(storage, staging_path, target)

    def read_ids(table):
        return "".join(row[0] for row in read_csv_rows(csv_dir / table))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(Storage, "publish", fail_for_one_table)
        export_entities(spark, snapshot_dir, str(csv_dir), **options)
    assert (read_ids("authors"), read_ids("authors_ids")) == ("01", "0")
    for processed_input in list(files)[:2]:
        path = tmp_path / "snapshot" / processed_input
        path.write_bytes(b"?" * path.stat().st_size)
    for _resume_attempt in range(2):
        export_entities(spark, snapshot_dir, str(csv_dir), resume=True, **options)
        assert read_ids("authors") == read_ids("authors_ids") == "012"


def test_flat_export_writes_named_files_with_one_header_for_any_id_key(spark, tmp_path):
    def run_export(id_key, n_files):
        records_by_file = [
            [{"id": f"X{n}", "ids": {id_key: f"own{n}"}}] for n in range(n_files)
        ]
        files = {
            data_file_path(e, name=str(n)): records
            for e in ENTITIES
            for n, records in enumerate(records_by_file)
        }
        snapshot_dir = write_files(tmp_path / id_key, files)
        export_flat_csv(spark, snapshot_dir, str(csv_dir), id_key, wave_bytes=1)
        return {
            str(path.relative_to(csv_dir)): gzip.decompress(path.read_bytes())
            .decode()
            .splitlines()
            for path in csv_dir.rglob("*.gz")
        }

    csv_dir = tmp_path / "flat csv"
    first_output = run_export("house_id", 2)
    units = list_csv_units(spark, str(csv_dir))
    assert len(first_output) == len(units) == 2 * 12 + 19
    assert all(
        first_output[unit.name][0] == ",".join(LAYOUTS[unit.table].header)
        for unit in units
    )
    assert first_output["works_ids_1.csv.gz"][1:] == ["X1,own1,,,,"]
    for entity in set(ENTITIES) - {"works"}:
        rows = sorted(first_output[f"{entity}_ids.csv.gz"][1:])
        assert [row.split(",")[:2] for row in rows] == [["X0", "own0"], ["X1", "own1"]]
    assert run_export("canonical", 2) == first_output


def test_flat_export_writes_manifest_and_rejects_stale_shards(
    spark, tmp_path, monkeypatch
):
    def read_output_files():
        return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}

    folder = tmp_path / "flat"
    csv_dir, small_snapshot, large_snapshot = str(folder), *(
        write_works_snapshot(tmp_path / str(n), n) for n in (1, 3)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(ExportManifest, "confirm", Mock(side_effect=OSError("stopped")))
        export_flat_csv(spark, small_snapshot, csv_dir)
    with pytest.raises(ValueError, match="did not finish"):
        list_csv_units(spark, csv_dir)

    export_flat_csv(spark, large_snapshot, csv_dir)
    assert (
        len(list_csv_units(spark, csv_dir)) == 55
        and verify_export(spark, csv_dir).isEmpty()
    )
    files_before = read_output_files()
    with pytest.raises(
        UnexpectedFilesError, match="24 of them from an earlier one"
    ) as exc_info:
        export_flat_csv(spark, small_snapshot, csv_dir)
    stale_files = {
        f"{layout.name}_{n}.csv.gz" for layout in WORKS.layouts for n in (1, 2)
    }
    assert (
        set(exc_info.value.names) == stale_files and read_output_files() == files_before
    )

    copy_dir = shutil.copytree(
        folder, tmp_path / "copy", ignore=shutil.ignore_patterns("works_1.*")
    )
    (copy_dir / "works_2.csv.gz").write_bytes(files_before[folder / "works_0.csv.gz"])
    write_files(copy_dir, {"works_9.csv.gz": ["h"], "authors.csv.gz": ["h"]})
    assert collect_sorted_rows(verify_export(spark, str(copy_dir))) == [
        ("authors.csv.gz", "altered"),
        ("works_1.csv.gz", "missing"),
        ("works_2.csv.gz", "altered"),
        ("works_9.csv.gz", "unlisted"),
    ]


def test_flat_export_matches_works_and_entities_exports(spark, odd_archive):
    shards = run_duckdb_sql(odd_archive, load_definition("flatten_works_to_csv"))[1]
    tables = run_duckdb_sql(odd_archive, load_definition("flatten_entities_to_csv"))[1]
    expected = [(f"{row[0]}_{row[1]}.csv.gz", *row[3:]) for row in shards]
    expected += [(f"{row[0]}.csv.gz", row[1], *row[3:]) for row in tables]
    files_df = replay.export_flat_csv_folder(spark, odd_archive)
    assert_rows_equal(
        files_df.select("file_name", "n_rows", "n_empty", "text_chars"), expected
    )


def test_inventory_computes_headers_and_totals_in_single_scan(spark, tmp_path):
    files = {
        "works_ids_0.csv.gz": ["a,b", 'W1,"é,x",,12,,', "W1,,d,,,"],
        "works_ids_1.csv.gz": ["c,d"],
        "works_ids_2.csv.gz": [],
    }
    totals_df = csv_unit_inventory(
        spark, list_csv_units(spark, write_files(tmp_path, files))
    )
    assert sorted(totals_df.collect()) == [
        ("works_ids_0.csv.gz", "works_ids", "a,b", 2, 1, 7, 8, 1),
        ("works_ids_1.csv.gz", "works_ids", "c,d", 0, 0, 0, 0, 0),
        ("works_ids_2.csv.gz", "works_ids", None, 0, 0, 0, 0, 0),
    ]
    assert count_node_output_rows(totals_df, "Scan text") == 4
