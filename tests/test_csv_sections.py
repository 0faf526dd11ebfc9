"""Tests for splitting gzip CSV files across tasks. The records and corruption are synthetic."""

import gzip
import random
import zlib
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bibliolake.operators.csv_framing import (
    compute_section_contexts,
    compute_framing,
    summary_of,
)
from bibliolake.plans.export import export_flat_csv
from bibliolake.sources import text_files
from bibliolake.sources.checksums import compute_file_checksums
from bibliolake.sources.csv_folder import (
    inspect_csv_units,
    list_csv_units,
    read_csv_records,
)
from bibliolake.sources.csv_sections import CsvSection, read_section_records
from tests.support.builders import write_files
from tests.support.compare import collect_sorted_rows
from tests.support.scale import iter_plan_nodes, largest_task_share

CONCEPTS_TABLE = "works_concepts"


def gzip_multi_member(content: bytes, size: int) -> bytes:
    return b"".join(
        gzip.compress(content[i : i + size]) for i in range(0, len(content), size)
    )


def make_concepts_csv(n_records: int) -> bytes:
    return "".join(f'W{n},"é\n""{n}""\n",1\n' for n in range(n_records)).encode()


def make_csv_units(spark, folder, contents):
    folder.mkdir(exist_ok=True)
    for n, content in enumerate(contents):
        (folder / f"{CONCEPTS_TABLE}_{n:04d}.csv.gz").write_bytes(content)
    return list_csv_units(spark, str(folder))


def reference_split_records(content: bytes) -> list[bytes]:
    if not content:
        return []
    header, *lines = content.removesuffix(b"\n").split(b"\n")
    records = [header]
    in_quotes = header.count(b'"') % 2 and not content.count(b'"') % 2
    for line in lines:
        records.append(records.pop() + b"\n" + line if in_quotes else line)
        in_quotes = records[-1].count(b'"') % 2
    return records


def is_valid_gzip(compressed: bytes) -> bool:
    try:
        pa.CompressedInputStream(pa.BufferReader(compressed), "gzip").read()
    except OSError:
        return False
    return True


@settings(max_examples=1000)
@given(st.lists(st.text('a"\n', max_size=8).map(str.encode), max_size=6))
def test_sections_yield_each_record_once_for_any_member_boundaries(chunks):
    members = list(map(gzip.compress, chunks))
    summaries = [summary_of([chunk]) for chunk in chunks]
    contexts = compute_section_contexts(
        summaries, compute_framing(summaries).header_is_open
    )
    file = pa.BufferReader(b"".join(members))
    actual = []
    for byte_range, context in zip(
        pairwise(accumulate(map(len, members), initial=0)), contexts
    ):
        for first_record_no, records in read_section_records(
            file, CsvSection("", *byte_range, *context)
        ):
            actual += enumerate(records.to_pylist(), first_record_no)
    assert actual == list(enumerate(reference_split_records(b"".join(chunks)), 1))


@pytest.mark.parametrize("section_bytes", [11, 300])
def test_split_read_matches_single_task_read(spark, tmp_path, section_bytes):
    def collect_records(units):
        return collect_sorted_rows(
            read_csv_records(spark, units), "unit_no", "record_no", "hex(csv_text)"
        )

    bodies = [
        header + make_concepts_csv(40)
        for header in (b"h\n", b'open,"header\n', b'"two\nlines"\n')
    ]
    bodies += [
        b"h\r\n\r\nW1,\xff,1\r\n" * 30 + suffix
        for suffix in (b"", b"unended", b'"open\n\n')
    ]
    bodies += [b'h\nW1,"' + b"long\n" * 200 + b'",1\nW2,C,1\n']
    compressed = [gzip.compress(b"") + gzip_multi_member(body, 25) for body in bodies]
    units = make_csv_units(
        spark,
        tmp_path / "a b%20[1]",
        [*compressed, gzip.compress(make_concepts_csv(300)), b""],
    )
    split_units = inspect_csv_units(
        spark, units, buffer_bytes=64, section_bytes=section_bytes
    )
    assert [bool(unit.sections) for unit in split_units] == [True] * len(bodies) + [
        False
    ] * 2
    assert collect_records(split_units) == collect_records(
        inspect_csv_units(spark, units)
    )


def test_oversized_file_is_split_across_tasks_without_shuffling_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "OVERSIZED_BYTES", 1000)
    units = inspect_csv_units(
        spark,
        make_csv_units(
            spark, tmp_path, [gzip_multi_member(make_concepts_csv(20_000), 4000)]
        ),
    )
    records_df = read_csv_records(spark, units)
    assert len(records_df.collect()) == 20_000 and largest_task_share(records_df) < 0.2
    shuffles = (
        node for node in iter_plan_nodes(records_df) if node.nodeName() == "Exchange"
    )
    n_shuffled = sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )
    assert n_shuffled == sum(map(len, units[0].sections.values()))


def test_checksums_are_independent_of_byte_ranges_and_filesystem(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "OVERSIZED_BYTES", 1000)
    contents = [
        random.Random(size).randbytes(size) for size in (0, 1, 999, 70_001, 200_000)
    ]
    make_csv_units(spark, tmp_path, contents)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    mount_key = "fs.viewfs.mounttable.copy.link./csv"
    hadoop_conf.set(mount_key, tmp_path.as_uri())
    try:
        for folder in (str(tmp_path), "viewfs://copy/csv"):
            files = [unit.files[0] for unit in list_csv_units(spark, folder)]
            assert compute_file_checksums(spark, files) == dict(
                zip(files, map(zlib.crc32, contents))
            )
    finally:
        hadoop_conf.unset(mount_key)
