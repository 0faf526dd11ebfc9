"""Tests for reports against hand-calculated results for a synthetic catalogue of four works."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from bibliolake.analytics import collaboration, impact
from bibliolake.operators import pair_totals
from bibliolake.reports import REPORTS
from tests.support.builders import (
    write_entity_archive,
    authorship,
    data_file_path,
    write_archive,
)
from tests.support.compare import assert_rows_equal, collect_sorted_rows


def work(
    work_id,
    year,
    source_id,
    cited_by_count,
    oa_status,
    authorships,
    concept_scores,
    references,
    **extra_fields,
) -> dict:
    return {
        "id": work_id,
        "publication_year": year,
        "primary_location": {"source": {"id": source_id}},
        "cited_by_count": cited_by_count,
        "open_access": oa_status
        and {"is_oa": oa_status != "closed", "oa_status": oa_status},
        "authorships": [authorship(*entry.split()) for entry in authorships],
        "concepts": [
            {"id": concept, "score": score} for concept, score in concept_scores.items()
        ],
        "referenced_works": references.split(),
        **extra_fields,
    }


def make_relationships(**relationships) -> list[dict]:
    return [
        {"id": institution_id, "relationship": kind}
        for institution_id, kind in relationships.items()
    ]


ABSTRACT = {"b": [1], "a": [0, 5], "c": [1], "x": ["no"]}
SOURCE_YEARS = [(2018, 2), (2019, 0), (2019, 9), (2020, 3), (2022, None)]
CATALOGUE_FILES = {
    data_file_path("works"): [
        work(
            "W1", 2018, "S1", 10, "gold", ["A1 I1 I2", "A2"], {"C2": 0.9, "C0": 0.5}, ""
        )
        | {"title": "One", "abstract_inverted_index": ABSTRACT},
        work(
            "W2",
            2018,
            None,
            9,
            None,
            ["A1 I1"],
            {},
            "W1 Wgone",
            updated_date="2023-01-01",
        ),
        work("W3", 2019, "S2", 4, None, ["A2 I2", "A1 I3"], {"C0": 0.1}, "W1 W2"),
        work(
            "W4",
            2021,
            None,
            None,
            "green",
            ["A1 I1"],
            {"C2": 0.3},
            "W2 W3",
            title="Four",
        ),
        {"id": "", "referenced_works": ["W1"]},
        '{"id": "W5"',
    ],
    data_file_path("works", "2023-07-01"): [
        work(
            "W2",
            2019,
            "S1",
            0,
            "closed",
            ["A1 I1"] * 2,
            {"C1": 0.5, "C0": 0.5},
            "W1 W1 W2 Wnew",
        )
        | {"title": "Two", "updated_date": "2023-06-20"}
    ],
    data_file_path("authors"): [
        {
            "id": "A1",
            "display_name": "Ann",
            "works_count": 5,
            "updated_date": "2023-02-01",
            "counts_by_year": [{"year": 2020}, {"year": "2020"}, {}],
            "last_known_institution": {"id": "I1"},
        },
        {
            "id": "A1",
            "display_name": "Old",
            "updated_date": None,
            "counts_by_year": [{"year": 2020}],
        },
        {"id": "a1 "},
        {"id": None},
    ],
    data_file_path("institutions"): [
        {
            "id": "I1",
            "country_code": "NL",
            "works_count": 3,
            "updated_date": "2023-01-01",
            "associated_institutions": make_relationships(I2="parent", I9="related"),
        },
        {
            "id": "I2",
            "country_code": "FR",
            "associated_institutions": make_relationships(I1="related"),
        },
        {"id": "I1", "country_code": "XX", "updated_date": "2023-05-01"},
    ],
    data_file_path("concepts"): [
        {"id": "C0", "level": 0},
        {"id": "C1", "level": 0},
        {"id": "C2", "level": 1, "ancestors": [{"id": "C0"}] * 2},
    ],
    data_file_path("sources"): [
        {
            "id": "S1",
            "display_name": "Journal",
            "publisher": "P",
            "counts_by_year": [
                {"year": year, "works_count": n} for year, n in SOURCE_YEARS
            ],
        },
        {"id": "S2", "display_name": "Letters"},
    ],
}

INSTITUTIONS_FILE = data_file_path("institutions")
EXPECTED_ROWS_BY_REPORT = {
    "reference_changes": [
        ("W2", "W2", "added"),
        ("W2", "Wnew", "added"),
        ("W2", "Wgone", "removed"),
    ],
    "rebuild_abstracts": [("W1", "a b c a", 4)],
    "audit_dropped_records": [
        ("authors", data_file_path("authors"), 4, "blank_id", None, None, None, None),
        (
            "institutions",
            INSTITUTIONS_FILE,
            3,
            "repeated_id",
            "I1",
            INSTITUTIONS_FILE,
            1,
            True,
        ),
    ],
    "audit_repeated_keys": [
        ("works", "W2", None, 2),
        ("authors", "A1", None, 2),
        ("authors_counts_by_year", "A1", 2020, 3),
        ("sources_counts_by_year", "S1", 2019, 2),
    ],
    "audit_dangling_references": [
        ("works_referenced_works", "referenced_work_id", 11, 2, 2),
        ("works_related_works", "related_work_id", 0, 0, 0),
        ("works_authorships", "author_id", 9, 2, 1),
        ("works_authorships", "institution_id", 8, 1, 1),
        ("authors", "last_known_institution", 1, 0, 0),
        ("institutions_associated_institutions", "associated_institution_id", 3, 1, 1),
        ("works_concepts", "concept_id", 6, 0, 0),
        ("concepts_ancestors", "ancestor_id", 2, 0, 0),
        ("works_locations", "source_id", 0, 0, 0),
    ],
    "audit_id_variants": [
        ("authors", "a1", "A1", 2, 2),
        ("authors", "a1", "a1 ", 1, 2),
    ],
    "audit_one_way_links": [
        ("I1", "I2", "parent", "child"),
        ("I2", "I1", "related", "related"),
    ],
    "reconcile_works_counts": [
        ("authors", "A1", 5, 4, 1),
        ("authors", "a1 ", None, 0, None),
        ("institutions", "I1", 3, 3, 0),
        ("institutions", "I2", None, 2, None),
        ("concepts", "C0", None, 3, None),
        ("concepts", "C1", None, 1, None),
        ("concepts", "C2", None, 2, None),
        ("sources", "S1", None, 2, None),
        ("sources", "S2", None, 1, None),
    ],
    "institution_year_output": [
        ("I1", 2018, 2, 1),
        ("I1", 2019, 1, 1),
        ("I1", 2021, 1, 1),
        ("I2", 2018, 1, 1),
        ("I2", 2019, 1, 1),
        ("I3", 2019, 1, 1),
        (None, 2018, 1, 1),
    ],
    "work_summary_table": [
        ("W1", "One", 2018, "gold", "S1", "Journal", "P", 2, "A1", "Ann", "FR,NL"),
        ("W2", "Two", 2019, "closed", "S1", "Journal", "P", 1, "A1", "Ann", "NL"),
        ("W3", None, 2019, None, "S2", "Letters", None, 2, "A2", None, "FR"),
        ("W4", "Four", 2021, "green", None, None, None, 1, "A1", "Ann", "NL"),
    ],
    "open_access_rollup": [
        ("publisher_year", "P", 2018, 1, 1, 1, 1, 0, 1.0),
        ("publisher_year", "P", 2019, 1, 1, 0, 0, 0, 0.0),
        ("publisher_year", None, 2019, 1, 0, 0, 0, 0, None),
        ("publisher_year", None, 2021, 1, 1, 1, 0, 1, 1.0),
        ("publisher", "P", None, 2, 2, 1, 1, 0, 0.5),
        ("publisher", None, None, 2, 1, 1, 0, 1, 1.0),
        ("all", None, None, 4, 3, 2, 1, 1, 2 / 3),
    ],
    "institution_fractional_credit": [
        ("I1", 3, 2.25, 2.5),
        ("I2", 2, 0.75, 4.5),
        ("I3", 1, 0.5, 2.0),
        (None, 1, 0.5, 5.0),
    ],
    "concept_subtree_output": [
        ("C0", 2018, 1, 1, 10),
        ("C0", 2019, 2, 2, 4),
        ("C0", 2021, 0, 1, 0),
        ("C1", 2019, 1, 1, 0),
        ("C2", 2018, 1, 1, 10),
        ("C2", 2021, 1, 1, 0),
    ],
    "country_collaboration": [("FR", "NL", 1, 1 / math.sqrt(2 * 3))],
    "author_affiliation_spells": [
        ("A1", "I1", 2018, 2019, 2),
        ("A1", "I1", 2021, 2021, 1),
        ("A1", "I2", 2018, 2018, 1),
        ("A1", "I3", 2019, 2019, 1),
        ("A2", "I2", 2019, 2019, 1),
    ],
    "source_yearly_growth": [
        ("S1", 2018, 2, None, None, 2, 2),
        ("S1", 2019, 0, 2, 0.0, 2, 2),
        ("S1", 2020, 3, 0, None, 5, 5),
        ("S1", 2022, None, None, None, 3, 5),
    ],
    "reconcile_citation_counts": [
        ("W1", 10, 2, 0, 8),
        ("W2", 0, 2, 1, -2),
        ("W3", 4, 1, 2, 3),
        ("W4", None, 0, 2, None),
    ],
    "author_citation_metrics": [("A1", 4, 5, 5, 2, 0), ("A2", 2, 3, 1, 1, 0)],
    "source_two_year_citedness": [
        ("S1", 2019, 1, 2, 2.0),
        ("S1", 2020, 2, 0, 0.0),
        ("S1", 2021, 1, 1, 1.0),
        ("S2", 2020, 1, 0, 0.0),
        ("S2", 2021, 1, 1, 1.0),
    ],
    "source_citation_flows": [("S1", "S1", 1, 1.0, 1.0), ("S2", "S1", 2, 1.0, 0.5)],
    "normalized_citation_scores": [
        ("W1", "C0", 2018, 10, 1, 1.0, 0.0),
        ("W2", "C0", 2019, 0, 2, 0.0, 0.0),
        ("W3", "C0", 2019, 4, 2, 2.0, 0.5),
    ],
    "citation_disruption": [("W2", 1, 1, 0.0), ("W3", 1, 0, -1.0)],
}


@pytest.fixture(scope="module")
def catalogue(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("four works"), CATALOGUE_FILES)


@pytest.fixture(scope="module")
def comparisons(spark, catalogue):
    """Run all report comparisons concurrently, since each one leaves most cores idle."""

    def check_report(name: str) -> None:
        assert_rows_equal(
            REPORTS[name](spark, catalogue), EXPECTED_ROWS_BY_REPORT[name]
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check_report, name) for name in EXPECTED_ROWS_BY_REPORT
        }


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_REPORT)
def test_report_matches_expected_rows(comparisons, name):
    comparisons[name].result()


def test_profiles_keys_as_present_null_or_absent(spark, catalogue):
    january, july = date(2023, 1, 1), date(2023, 7, 1)
    profile_df = REPORTS["profile_snapshot_keys"](spark, catalogue)
    assert collect_sorted_rows(
        profile_df.where("field_name = 'updated_date'").drop("field_name")
    ) == [
        ("authors", 2, 1, 2, january, january),
        ("institutions", 2, 0, 1, january, january),
        ("works", 2, 0, 4, january, july),
    ]


def test_repeated_author_list_is_expanded_into_pairs_once(spark, tmp_path, monkeypatch):
    authorships = [authorship(f"A{n}") for n in range(100)]
    works = [
        {"id": f"W{n}", "publication_year": 2000 + n, "authorships": authorships}
        for n in range(33)
    ]
    original_expand = pair_totals._expanded
    pair_counts = []

    def expand_spy(*args, **kwargs):
        pair_counts.append((expanded_df := original_expand(*args, **kwargs)).count())
        return expanded_df

    monkeypatch.setattr(pair_totals, "_expanded", expand_spy)
    pairs_df = collaboration.coauthor_pairs(
        spark, write_entity_archive(tmp_path, works=works)
    )
    assert_rows_equal(
        pairs_df.drop("author_a", "author_b"), [(33, 1 / 3, 2000, 2032)] * 4950
    )
    assert pair_counts == [4950]


def test_large_author_list_is_not_duplicated_per_reference(
    spark, tmp_path, monkeypatch
):
    authorships = [authorship(f"A{n}") for n in range(500)]
    works = [
        {"id": f"W{n}", "authorships": authorships[: 1 + n % 2]} for n in range(200)
    ]
    works.append(
        {
            "id": "big",
            "authorships": authorships,
            "referenced_works": [w["id"] for w in works],
        }
    )
    original_lookup, input_sizes = impact.lookup, []

    def lookup_spy(df, *args):
        input_sizes.append(
            df.selectExpr("sum(length(to_json(struct(*))))").first()[0] or 0
        )
        return original_lookup(df, *args)

    monkeypatch.setattr(impact, "lookup", lookup_spy)
    metrics_df = impact.author_citation_metrics(
        spark, write_entity_archive(tmp_path, works=works)
    )
    self_citing_df = metrics_df.where("n_self_citations > 0")
    assert collect_sorted_rows(self_citing_df, "author_id", "n_self_citations") == [
        ("A0", 200),
        ("A1", 100),
    ]
    assert sum(input_sizes) < 200 * 50
