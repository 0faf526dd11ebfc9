"""Tests for repairing loaded tables and salvaging rejected files. Invalid records are synthetic."""

import csv
import gzip
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bibliolake.operators.csv_records import split_records_lenient
from bibliolake.plans.backup import dump_warehouse, restore_warehouse
from bibliolake.plans.salvage import read_quarantined_records, salvage_csv
from bibliolake.sinks.warehouse import Warehouse
from bibliolake.sources import csv_folder
from tests.support.builders import write_files
from tests.support.compare import collect_sorted_rows

YEARLY_COUNTS_TABLE = "authors_counts_by_year"
INVALID_LINES = [
    "A,2020.5,1,,",
    ",2020.0,1,,",
    "A,3000000000.0,1,,",
    "A,2020.,1,,",
    "A,1",
]
EXPORT_FILES = {
    f"{YEARLY_COUNTS_TABLE}_0.csv.gz": ["h", "loaded,2000,1,,"],
    f"{YEARLY_COUNTS_TABLE}_1.csv.gz": [
        "h",
        "1.0,2001,1,,",
        *['A," +2020.00 ",-3.0,,'] * 2,
        *INVALID_LINES,
    ],
    "funders.csv.gz": ["h", "F1"],
}
ALL_ROWS = [("1.0", 2001, 1), ("A", 2020, -3), ("A", 2020, -3), ("loaded", 2000, 1)]


def stored(spark, namespace):
    return collect_sorted_rows(
        Warehouse(spark, namespace).table(YEARLY_COUNTS_TABLE),
        "author_id",
        "year",
        "works_count",
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.text('a,"\r\n', max_size=5), min_size=2, max_size=3), max_size=5
    )
)
def test_lenient_split_preserves_valid_record_boundaries(rows):
    def to_csv_record(row):
        csv.writer(buffer := io.StringIO()).writerow(row)
        return buffer.getvalue().removesuffix("\n").encode()

    records = list(map(to_csv_record, rows))
    assert (
        list(
            split_records_lenient(
                (line for r in records for line in r.split(b"\n")), 99
            )
        )
        == records
    )


def test_unmatched_quote_quarantines_only_its_own_line(
    spark, tmp_path, namespace, monkeypatch
):
    monkeypatch.setattr(csv_folder, "MAX_RECORD_BYTES", 100)
    lines = [
        b'"h',
        b'W1,"stray',
        b"W2,plain",
        b'W3,"two\nlines"',
        b"W4,\xff",
        b'W5,"stray',
    ]
    content = b"\n".join([*lines, *[b"W6,far"] * 20_000])
    (tmp_path / "works_related_works.csv.gz").write_bytes(gzip.compress(content))
    assert collect_sorted_rows(salvage_csv(spark, str(tmp_path), namespace))[0][2:] == (
        20_002,
        0,
        3,
    )
    salvaged_df = Warehouse(spark, namespace).table("works_related_works").distinct()
    assert collect_sorted_rows(salvaged_df) == [
        ("W2", "plain"),
        ("W3", "two\nlines"),
        ("W6", "far"),
    ]
    problems = collect_sorted_rows(
        read_quarantined_records(spark, namespace), "record_no", "problem"
    )
    assert problems == [(2, "shape"), (5, "encoding"), (6, "shape")]
