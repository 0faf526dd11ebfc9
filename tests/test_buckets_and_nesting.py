"""Tests for bucketed tables and rebuilding nested documents. All records are synthetic."""

import gzip
import json

import pytest

from bibliolake.definitions import load_definition
from bibliolake.model.entities import WORKS
from bibliolake.operators.nest import build_nested_works
from bibliolake.operators.records import parse_records
from bibliolake.operators.unnest import flatten_to_typed_rows
from bibliolake.operators.versions import get_latest_stored_records, get_latest_records
from bibliolake.plans import replay
from bibliolake.plans.build import build_directly
from bibliolake.plans.nesting import WORKS_TABLES, append_works, nest_works
from bibliolake.runtime.frames import create_literal_df
from bibliolake.runtime.scratch import stage
from bibliolake.sinks.warehouse import Warehouse
from bibliolake.sources.archive import Archive
from tests.support.builders import authorship, write_files
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.scale import list_exchanges, measure_shuffle


def stage_work_records(spark, *records):
    lines_df = create_literal_df(spark, zip(map(json.dumps, records)), "line string")
    return stage(parse_records(lines_df, WORKS))


def join_works_with_child(warehouse, child_table):
    works_df = warehouse.table("works")
    child_df = warehouse.table(child_table)
    return works_df.join(child_df.hint("merge"), works_df.id == child_df.work_id)


def test_bucketed_joins_avoid_shuffle_after_append(spark, tmp_path, namespace):
    def read_data_files():
        return {
            path: path.read_bytes()
            for path in (tmp_path / namespace).rglob("*.parquet")
        }

    warehouse = Warehouse(spark, namespace).create_tables(WORKS_TABLES, n_buckets=3)
    works = [{"id": f"W{n}", "related_works": ["a", "b"]} for n in range(40)]
    append_works(warehouse, stage_work_records(spark, *works[:20]))
    initial_files = read_data_files()
    append_works(warehouse, stage_work_records(spark, *works[20:]))

    assert initial_files.items() < read_data_files().items()
    assert len(list((tmp_path / namespace / "works").glob("*.parquet"))) == 2 * 3
    assert not any(
        list_exchanges(join_works_with_child(warehouse, child_table))
        for child_table in WORKS_TABLES[1:]
    )
    assert join_works_with_child(warehouse, "works_related_works").count() == 80
    assert not list_exchanges(build_nested_works(warehouse.tables()))
    with pytest.raises(ValueError, match="not created with 4 buckets"):
        warehouse.create_tables(n_buckets=4)


def test_hot_key_bucket_is_written_by_multiple_tasks(spark, namespace):
    warehouse = Warehouse(spark, namespace).create_tables(
        ["works_related_works"], n_buckets=4
    )
    skewed_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "string(id % 3 * id) AS work_id", "uuid()"
    )
    spark.conf.set(conf_key := "spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    try:
        warehouse.append("works_related_works", skewed_df)
    finally:
        spark.conf.unset(conf_key)
    hot_key_df = warehouse.table("works_related_works").where("work_id = '0'")
    assert hot_key_df.select("_metadata.file_path").distinct().count() >= 4


def test_nested_document_matches_source_record_structure(spark, tmp_path, namespace):
    authorships = [
        authorship("A", "I1"),
        authorship("A", "I1", "I2"),
        authorship("A"),
        authorship("A"),
    ]
    work = {
        "id": "W",
        "cited_by_count": "7",
        "authorships": authorships,
        "ids": {"x": 1},
        "mesh": [{}],
    }
    warehouse = Warehouse(spark, namespace).create_tables(WORKS_TABLES)
    append_works(warehouse, records_df := stage_work_records(spark, work))
    nest_works(spark, namespace, str(tmp_path / "out"))
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*/*/*/*.gz")
    )
    document = json.loads(content)
    institution_ids = [
        [institution["id"] for institution in entry["institutions"]]
        for entry in document["authorships"]
    ]
    assert institution_ids == [[], [], ["I1", "I1", "I2"]]
    assert (document["cited_by_count"], document["locations"], document["biblio"]) == (
        7,
        [],
        None,
    )
    assert set(document["ids"].values()) == set(document["mesh"][0].values()) == {None}

    warehouse.append("works_ids", flatten_to_typed_rows(records_df, WORKS.layouts[7]))
    with pytest.raises(Exception, match="W has several rows in works_ids"):
        nest_works(spark, namespace, str(tmp_path / "twice"))


def test_nest_and_flatten_round_trip_preserves_rows(spark, odd_archive):
    documents_df = stage(replay.nest_works_from_tables(spark, odd_archive))
    assert_matches_sql(
        documents_df.drop("document"),
        odd_archive,
        load_definition("nested_work_totals"),
    )
    reparsed_df = stage(
        parse_records(documents_df.selectExpr("document AS line"), WORKS)
    )
    records_df = Archive(spark, odd_archive).records(
        WORKS, [*reparsed_df.columns, "updated_date"]
    )
    latest_df = stage(get_latest_records(records_df, *reparsed_df.columns[1:]))
    for layout in WORKS.layouts:
        assert (
            collect_sorted_rows(flatten_to_typed_rows(reparsed_df, layout))
            == collect_sorted_rows(flatten_to_typed_rows(latest_df, layout))
            != []
        )


def test_deduplication_shuffles_only_records_with_duplicate_ids(spark):
    rows = [(f"W{n % 190}", None, "file", n, f"{n:5000}") for n in range(200)]
    rows += [
        rows[50],
        ("W3", "2023-01-01", "early", 0, "newest"),
        ("", None, "file", 200, ""),
    ]
    schema = (
        "id string, updated_date string, file_path string, line_no bigint, title string"
    )
    records_df = stage(create_literal_df(spark, rows, schema))
    latest_df = get_latest_stored_records(records_df, "title")
    expected = collect_sorted_rows(
        get_latest_records(records_df, "title"), "id", "title"
    )
    assert (
        collect_sorted_rows(latest_df, "id", "title") == expected
        and len(expected) == 190
    )
    assert measure_shuffle(latest_df, "dataSize") < 200 * 5000 / 5


def test_empty_archive_produces_no_documents(spark, empty_archive):
    assert replay.nest_works_from_tables(spark, empty_archive).isEmpty()
