"""Tests for flattening hand-written records into table rows. The malformed lines are synthetic."""

import json
from datetime import datetime

import pytest

from bibliolake.model.entities import ENTITIES, WORKS
from bibliolake.model.layouts import LAYOUTS
from bibliolake.operators.records import (
    MalformedLineError,
    filter_malformed_lines,
    parse_lines,
)
from bibliolake.quality.lines import quarantine_malformed_lines
from bibliolake.quality.records import UnknownFieldError, report_unknown_fields
from bibliolake.sources.archive import Archive
from tests.support.builders import write_entity_archive, data_file_path, write_archive
from tests.support.compare import assert_rows_equal, collect_sorted_rows

WORK_RECORDS = [
    {
        "id": "W1",
        "title": "",
        "publication_year": "2020",
        "abstract_inverted_index": {"a": [0]},
        "primary_location": {"source": {"id": "S1"}, "is_oa": False},
        "best_oa_location": {"source": None, "pdf_url": "u"},
        "locations": [
            {"source": {"id": "S1"}},
            {"source": {"id": ""}},
            {"source": None},
            None,
        ],
        "authorships": [
            {
                "author_position": "first",
                "author": {"id": "A1"},
                "institutions": [{"id": "I1"}, {"id": None}, {"id": "I1"}],
            },
            {"author_position": "middle", "author": {}, "institutions": [{"id": "I2"}]},
            {"author_position": "last", "author": {"id": "A2"}, "institutions": []},
        ],
        "biblio": {"volume": None},
        "concepts": [{"id": "C1", "score": 0.0}, {"score": 0.5}],
        "ids": {"mag": "3000000000", "work_id": "other"},
        "mesh": [{"descriptor_ui": "D1"}, {}],
        "open_access": {"is_oa": False},
        "referenced_works": ["W2", "W2", "", None, "W1"],
        "related_works": [" "],
    },
    {
        "id": "W2",
        "publication_year": 2020.0,
        "best_oa_location": {"source": {"id": "S2"}},
    },
    {
        "id": "W2",
        "biblio": {},
        "concepts": None,
        "mesh": [None],
        "authorships": [{"author": None}, {"author": {"id": "A3"}}],
    },
    {"title": 12, "referenced_works": ["W1"]},
]

EXPECTED_WORK_ROWS = {
    "works": (
        "id title publication_year abstract_inverted_index",
        [
            ("W1", None, 2020, None),
            *[("W2", None, None, None)] * 2,
            (None, "12", None, None),
        ],
    ),
    "works_primary_locations": ("work_id source_id is_oa", [("W1", "S1", False)]),
    "works_locations": ("work_id source_id", [("W1", "S1")]),
    "works_best_oa_locations": ("work_id source_id", [("W2", "S2")]),
    "works_authorships": (
        "work_id author_position author_id institution_id",
        [
            *[("W1", "first", "A1", "I1")] * 2,
            ("W1", "last", "A2", None),
            ("W2", None, "A3", None),
        ],
    ),
    "works_biblio": ("work_id volume", [("W1", None)]),
    "works_concepts": ("work_id concept_id score", [("W1", "C1", 0.0)]),
    "works_ids": ("work_id mag", [("W1", 3_000_000_000)]),
    "works_mesh": ("work_id descriptor_ui", [("W1", "D1"), ("W1", None)]),
    "works_open_access": ("work_id is_oa", [("W1", False)]),
    "works_referenced_works": (
        "*",
        [("W1", "W2"), ("W1", "W2"), ("W1", "W1"), (None, "W1")],
    ),
    "works_related_works": ("*", [("W1", " ")]),
}


@pytest.fixture
def flattened(spark, tmp_path):
    def build_table(name: str, *lines):
        archive_dir = write_entity_archive(
            tmp_path / name, **{LAYOUTS[name].entity: lines}
        )
        return Archive(spark, archive_dir).table(name)

    return build_table


def test_model_has_expected_table_and_column_counts():
    columns = [field for layout in LAYOUTS.values() for field in layout.columns]
    assert [len(entity.layouts) for entity in ENTITIES.values()] == [12, 3, 5, 5, 3, 3]
    assert len(columns) == 196
    assert sum(field.required for field in columns) == 23
    assert sum(bool(layout.key) for layout in LAYOUTS.values()) == 16
    assert sum(layout.strict for layout in LAYOUTS.values()) == 10


@pytest.mark.parametrize("name", EXPECTED_WORK_ROWS)
def test_works_tables_match_expected_rows(flattened, name):
    columns, expected = EXPECTED_WORK_ROWS[name]
    assert_rows_equal(
        flattened(name, *WORK_RECORDS, "", "{bad").select(*columns.split()), expected
    )


def test_authors_keep_every_record_with_an_id(flattened):
    author = {
        "id": "A1",
        "display_name_alternatives": ["Zoë", None],
        "last_known_institution": {"id": "I1"},
        "updated_date": "2023-01-01T05:06:07.123456",
    }
    authors_df = flattened(
        "authors", author, {"id": "A1"}, {"id": ""}, {"id": None}, {}
    )
    assert_rows_equal(
        authors_df.select(
            "display_name_alternatives", "last_known_institution", "updated_date"
        ),
        [
            ('["Zoë", null]', "I1", datetime(2023, 1, 1, 5, 6, 7, 123456)),
            ("null", None, None),
        ],
    )


def test_deduplication_keeps_first_record_and_its_child_rows(spark, tmp_path):
    def make_concept(ancestor_id, updated_date):
        return {
            "id": "C1",
            "ancestors": [{"id": ancestor_id}],
            "updated_date": updated_date,
        }

    files = {
        data_file_path("concepts", "2023-02-01"): [make_concept("C9", "2023-09-09")],
        data_file_path("concepts", "2023-01-01"): [
            make_concept("C0", None),
            make_concept("C8", "2023-08-08"),
        ],
    }
    archive = Archive(spark, write_archive(tmp_path, files))
    assert collect_sorted_rows(archive.table("concepts_ancestors")) == [("C1", "C0")]
    assert collect_sorted_rows(archive.table("concepts"), "id", "updated_date") == [
        ("C1", None)
    ]


def test_misspelled_association_key_is_used_only_if_correct_key_is_absent(flattened):
    legacy_fields = {"associated_insitutions": [{"id": "old"}]}
    links_df = flattened(
        "institutions_associated_institutions",
        {"id": "absent", **legacy_fields, "geo": {"associated_institutions": None}},
        {"id": "null", **legacy_fields, "associated_institutions": None},
        {"id": "empty", **legacy_fields, "associated_institutions": []},
        {"id": "both", **legacy_fields, "associated_institutions": [{"id": "new"}]},
    )
    assert collect_sorted_rows(links_df) == [
        ("absent", "old", None),
        ("both", "new", None),
    ]


def test_nested_object_produces_row_if_it_has_any_key(flattened):
    locations = [{}, {"latitude": 0}, {"postcode": None}]
    geo_df = flattened(
        "institutions_geo",
        *({"id": f"I{n}", "geo": g} for n, g in enumerate(locations)),
    )
    assert collect_sorted_rows(geo_df, "institution_id", "latitude") == [
        ("I1", 0.0),
        ("I2", None),
    ]


def test_parent_publisher_object_is_serialized_as_compact_json(flattened):
    parents = ["P0 \\uD83D", {"id": "P0", "name": "é 𝛼"}]
    records = [
        {"id": f"P{n}", "parent_publisher": parent}
        for n, parent in enumerate(parents, 1)
    ]
    lines = [json.dumps(record, ensure_ascii=False) for record in records]
    escaped = {**records[1], "id": "P3"}
    assert collect_sorted_rows(
        flattened("publishers", *lines, escaped), "id", "parent_publisher"
    ) == [
        ("P1", "P0 \\uD83D"),
        ("P2", '{"id":"P0","name":"é 𝛼"}'),
        ("P3", json.dumps(parents[1], separators=(",", ":"))),
    ]


def test_issn_lists_are_ascii(flattened):
    record = {"id": "S1", "issn": ["é"], "ids": {"other": 1}}
    assert collect_sorted_rows(flattened("sources", record), "issn") == [
        ('["\\u00e9"]',)
    ]
    assert collect_sorted_rows(flattened("sources_ids", record), "issn") == [("null",)]


def test_malformed_lines_are_tagged_with_reason(spark, tmp_path):
    lines = [
        ' {"id": "W1"}\t',
        " \t",
        "{bad",
        "null",
        '[{"id": "W1"}]',
        "{} {}",
        '{"biblio": []}',
    ]
    archive = Archive(spark, write_entity_archive(tmp_path, works=lines))
    malformed_df = filter_malformed_lines(parse_lines(archive.lines(WORKS), WORKS))
    reasons = ["not_json", "not_object", "not_object", "not_json", "wrong_shape"]
    assert_rows_equal(malformed_df.select("line", "reason"), zip(lines[2:], reasons))


def test_non_utf8_line_is_malformed(spark):
    lines_df = spark.sql(
        """SELECT string(encode('{"id": "Zoë"}', 'ISO-8859-1')) AS line"""
    )
    assert collect_sorted_rows(parse_lines(lines_df, WORKS), "is_record", "reason") == [
        (False, "not_json")
    ]


def test_strict_audits_raise_descriptive_errors(spark, tmp_path):
    archive_dir = write_entity_archive(
        tmp_path, authors=[{"id": "A1", "ids": {"new_key": None}}, "{bad"]
    )
    with pytest.raises(MalformedLineError, match="data/authors/.*, line 2: not_json"):
        quarantine_malformed_lines(spark, archive_dir, strict=True)
    with pytest.raises(
        UnknownFieldError, match="authors_ids has no column for 'new_key'"
    ):
        report_unknown_fields(spark, archive_dir, strict=True)


@pytest.mark.parametrize("name", LAYOUTS)
def test_table_plan_has_one_parse_no_python_udf_and_at_most_one_shuffle(
    flattened, capsys, name
):
    table_df = flattened(name, {"id": "X"})
    assert ", ".join(map(" ".join, table_df.dtypes)) == LAYOUTS[name].schema
    table_df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("from_json(") == 1
    assert "Python" not in plan
    assert plan.count(") Exchange") == (
        0 if name.startswith(("works", "authors")) else 1
    )
