"""Test loading CSV into the catalog and into a database. The malformed files are synthetic."""

import gzip

import pytest
from bibliolake.quality.csv_files import find_csv_folder_violations
from bibliolake.runtime import scratch
from tests.support.builders import write_files
from tests.support.compare import collect_sorted_rows

CONCEPTS_TABLE = "works_concepts"

MIXED_FILES = {
    "works_concepts_0.csv.gz": ["wrong,header", "W1,C1,0.5", "W1,C1,0.5"],
    "works_concepts_1.csv.gz": ["h", "W2,C1,0.5", "W2,C2,high", "W2,C3"],
    "works_concepts_10.csv.gz": ["h", ',"C\n2",'],
    "works_concepts_2.csv.gz": ["h", 'W3,"left,open', "W3,C1,1"],
    "works_mesh_0.csv.gz": ["h"],
    "works_biblio.csv.gz": ["h", '"",1,2,3,4'],
    "funders.csv.gz": ["h", "F1"],
}


@pytest.fixture(params=["cached", "written"])
def cached_and_written(request, monkeypatch):
    """Cover both paths for validated records: cached if small, otherwise written to scratch space."""
    if request.param == "written":
        monkeypatch.setattr(scratch, "CACHE_BYTES_PER_CORE", 0)


def test_reports_all_violations_in_rejected_files(spark, tmp_path):
    violations_df = find_csv_folder_violations(
        spark, write_files(tmp_path, MIXED_FILES)
    )
    assert collect_sorted_rows(
        violations_df, "file_name", "record_no", "problem", "field_text"
    ) == [
        ("works_biblio.csv.gz", 2, "missing", None),
        ("works_concepts_1.csv.gz", 3, "bad_value", "high"),
        ("works_concepts_1.csv.gz", 4, "shape", None),
        ("works_concepts_2.csv.gz", 2, "shape", None),
    ]
